"""Physical plans: no Python UDF, no nested-loop or cartesian join, pushed-down projections,
and one scan of the student table where one is enough."""

from __future__ import annotations

import contextlib
import io

import pytest

from estrato.plans import audits, extracts, gold, indicators, proficiency, targets

BATCH_QUERIES = [
    extracts.extract_students, gold.rate_by_municipality_year, gold.targets_vs_results,
    gold.yearly_rate_trend, indicators.rate_by_state_year, indicators.rate_rollup,
    indicators.top_schools_by_rate, indicators.school_coverage, audits.quality_report,
    audits.student_null_profile, audits.key_duplicate_rows, audits.orphan_student_rows,
    audits.unmatched_student_count, audits.undecoded_codes, targets.target_gap_ranking,
    targets.national_target_progress, targets.state_target_progress,
    proficiency.label_cutoff_consistency, proficiency.proficiency_quantiles_by_state,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_or_nested_loop_operators(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in plan


def test_null_profile_scans_students_once(spark, sf0001):
    plan = plan_text(audits.student_null_profile(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
    locations = [line for line in plan.splitlines() if "Location:" in line and "alunos.parquet" in line]
    assert scans and len(locations) == 1


def test_projection_reaches_the_scan(spark, sf0001):
    plan = plan_text(targets.level_share_check(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:")]
    assert schemas and all("media_portugues" not in s and "taxa_alfabetizacao" not in s for s in schemas)


def test_dimensions_are_broadcast(spark, sf0001):
    plan = plan_text(extracts.extract_students(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan
