"""The blocked prefix sum and the best cut-off against brute force on small built rows."""

from __future__ import annotations

import random


from estrato.operators.scan import prefix_sum_before
from estrato.plans.proficiency import best_cutoff


def test_prefix_sum_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        values = rng.sample(range(10_000), 600 if g == "a" else 37)
        rows += [(g, float(v), rng.randint(-5, 5)) for v in values]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    got = {(r.g, r.x): r.before for r in prefix_sum_before(df, ["g"], "x", "w", "before", blocks=16).collect()}
    for g, x, _ in rows:
        expected = sum(w for g2, x2, w in rows if g2 == g and x2 < x)
        assert got[(g, x)] == expected


def test_prefix_sum_single_value_group(spark):
    df = spark.createDataFrame([("only", 1.0, 3)], "g string, x double, w long")
    assert prefix_sum_before(df, ["g"], "x", "w", "before").first()["before"] == 0


def test_best_cutoff_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for year in [2023, 2024]:
        for _ in range(300):
            score = round(rng.uniform(600, 900), 1)
            literate = "Sim" if score + rng.gauss(0, 30) >= 743 else "Não"
            rows.append((year, score, literate))
    rows.append((2025, 700.0, "Sim"))  # a year with one row
    df = spark.createDataFrame(rows, "ano long, proficiencia double, alfabetizado string")
    got = {r.ano: (r.corte, r.acertos, r.linhas) for r in best_cutoff(df).collect()}
    for year in {r[0] for r in rows}:
        sub = [r for r in rows if r[0] == year]
        best = None
        for c in sorted({r[1] for r in sub}):
            hits = sum((s >= c) == (lab == "Sim") for _, s, lab in sub)
            if best is None or hits > best[1]:
                best = (c, hits)
        assert got[year] == (best[0], best[1], len(sub))
