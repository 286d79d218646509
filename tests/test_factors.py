"""Literacy factors against a plain fit on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from estrato.plans.factors import SHRINKAGE, factor_odds


def _plain_fit(rows, factors):
    """Odds ratios by Newton steps over single rows, one column per factor value."""
    known = [(k, v) for k in range(factors) for v in sorted({r[k] for r in rows}, key=str)]
    x = np.array([[1.0] + [float(r[k] == v) for k, v in known] for r in rows])
    y = np.array([r[factors] for r in rows], float)
    penalty = np.diag([0.0] + [2 * SHRINKAGE] * len(known))
    beta = np.zeros(len(known) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (p - y) / len(y) + penalty @ beta
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, slope)
    return {kv: math.exp(b) for kv, b in zip(known, beta[1:])}


def test_odds_are_those_of_the_plain_fit(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        a, b, year = rng.choice(["SP", "RJ", "", None]), rng.choice(["x", "y"]), 2024
        chance = 0.3 + 0.4 * (a == "SP") + 0.2 * (b == "x")
        rows.append((a, b, year, int(rng.random() < chance)))
    rows.append(("rare", "x", 2024, 1))
    df = spark.createDataFrame(rows, "a string, b string, year long, y int")
    got = {(r.fator, r.valor): (r.linhas, r.razao_chances) for r in factor_odds(df, ["a", "b", "year"], F.col("y")).collect()}
    expected = _plain_fit(rows, 3)
    assert len(got) == len(expected)
    for (k, value), ratio in expected.items():
        n, odds = got["a b year".split()[k], None if value is None else str(value)]
        assert n == sum(r[k] == value for r in rows) and math.isclose(odds, ratio, rel_tol=1e-4)


def test_without_two_outcomes_there_are_no_odds(spark):
    df = spark.createDataFrame([("SP", 1), (None, 1)], "a string, y int")
    assert sorted(map(tuple, factor_odds(df, ["a"], F.col("y")).collect()), key=str) == [("a", "SP", 1, None), ("a", None, 1, None)]
    assert factor_odds(df.limit(0), ["a"], F.col("y")).count() == 0
