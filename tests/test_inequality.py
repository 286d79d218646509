"""The spread of scores over nested groups against a plain computation on made-up scores."""

from __future__ import annotations

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from estrato.plans.proficiency import nested_spread


def _expected(rows):
    """(groups, sum over rows of the squared distance from the mean around them) of each level."""
    def mean(prefix):
        return fmean(x for *key, x in rows if tuple(key[: len(prefix)]) == prefix)

    out = {"aluno": (len(rows), sum((x - mean(tuple(key))) ** 2 for *key, x in rows))}
    for depth, level in enumerate(("outer", "inner"), 1):
        groups = {tuple(key[:depth]) for *key, _ in rows}
        out[level] = (len(groups), sum((mean(tuple(key[:depth])) - mean(tuple(key[: depth - 1]))) ** 2 for *key, _ in rows))
    return out


@pytest.mark.parametrize("height", [0.0, 1e9])
def test_spread_adds_up_however_high_the_scores_are(spark, height):
    rng = random.Random(3)
    rows = [(o, i, float(rng.randint(0, 50))) for o in ("a", "b", None) for i in ("x", "y", None) for _ in range(rng.randint(1, 9))]
    df = spark.createDataFrame([(2024, o, i, x + height) for o, i, x in rows], "ano int, outer string, inner string, x double")
    groups = df.groupBy("ano", "outer", "inner").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("spread")
    )
    got = {r.nivel: (r.grupos, r.dispersao) for r in nested_spread(groups, ["outer", "inner"]).collect()}
    assert got == {k: (n, pytest.approx(v, rel=1e-5)) for k, (n, v) in _expected(rows).items()}
