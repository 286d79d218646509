"""Approximate queries against their exact counterparts: distinct students within 5% and
quantiles within one percentile rank; the risk model against held-out outcomes."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from estrato.plans import indicators, proficiency, risk, silver
from estrato.sources.tables import read_source


def test_approx_distinct_students_within_five_percent(spark, sf001):
    approx = {(r.id_municipio, r.ano): (r.linhas, r.alunos_aprox)
              for r in indicators.approx_distinct_students(spark, sf001).collect()}
    exact = {(r.id_municipio, r.ano): (r.linhas, r.n)
             for r in silver.clean_students(spark, sf001).groupBy("id_municipio", "ano").agg(
                 F.count(F.lit(1)).alias("linhas"), F.count_distinct("id_aluno").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, (rows, n) in exact.items():
        got_rows, est = approx[key]
        assert got_rows == rows
        assert (est == 0) == (n == 0)
        assert abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, sf001):
    students = indicators.with_state(
        silver.clean_students(spark, sf001), read_source(spark, sf001, "diretorio_municipio")
    ).filter(F.col("proficiencia").isNotNull())
    scores = {}
    for r in students.select("sigla_uf", "ano", "proficiencia").collect():
        scores.setdefault((r.sigla_uf, r.ano), []).append(r.proficiencia)
    got = proficiency.proficiency_quantiles_by_state(spark, sf001).collect()
    assert len(got) == len(scores)
    for r in got:
        values = sorted(scores[(r.sigla_uf, r.ano)])
        n = len(values)
        assert r.linhas == n
        for q, v in ((0.5, r.mediana), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_risk_scores_rank_held_out_municipalities(spark):
    """Made-up municipalities whose distance to the target decides the outcome, with noise: scores of
    held-out ones must order missed before met targets, which a constant score cannot."""
    rng = random.Random(5)
    rows = []
    for k in range(400):
        rate, target = rng.uniform(30, 90), 60.0
        others = [rng.uniform(0, 20) for _ in range(len(risk.FEATURES) - 3)]
        missed = float(rate + rng.gauss(0, 4) < target)
        rows.append((k, rate, *others, target, target - rate, missed))
    examples = spark.createDataFrame(rows, ["k", *risk.FEATURES, "label"])
    scored = risk.fit_and_score(examples.where("k % 4 != 0"), examples.where("k % 4 = 0")).collect()
    missed = [r.prob_nao_atingir for r in scored if r.label]
    met = [r.prob_nao_atingir for r in scored if not r.label]
    ordered = sum(a > b for a in missed for b in met) / (len(missed) * len(met))
    assert ordered > 0.9


def test_risk_model_reads_the_students_once(spark, sf0001):
    # Fitting, which reads its examples many times, must not go back to the source tables.
    assert not any("alunos" in f for f in risk.municipality_risk_model(spark, sf0001).inputFiles())


def test_risk_model_scores_directory_municipalities_with_a_target(spark, sf001):
    rows = risk.municipality_risk_model(spark, sf001).collect()
    known = {r.id_municipio.strip().zfill(7) for r in read_source(spark, sf001, "diretorio_municipio").collect()}
    assert rows and {r.id_municipio for r in rows} <= known
    assert all((r.meta_seguinte is None) == (r.prob_nao_atingir is None) for r in rows)
    assert len({r.prob_nao_atingir for r in rows if r.prob_nao_atingir is not None}) > 1
