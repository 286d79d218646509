"""Each query against its DuckDB SQL over the same source tables, on the
regular tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from estrato.plans import (
    audits, events, extracts, gate, gold, indicators, jobs, panels, proficiency, recovery, silver, sql, targets,
)
from tests.conftest import assert_same_rows, duck

CASES = [
    ("extract_students", extracts.extract_students, extracts.EXTRACT_STUDENTS_SQL, False),
    ("extract_municipal_results", extracts.extract_municipal_results, extracts.EXTRACT_MUNICIPAL_RESULTS_SQL, False),
    ("extract_state_results", extracts.extract_state_results, extracts.EXTRACT_STATE_RESULTS_SQL, False),
    ("extract_municipal_targets", extracts.extract_municipal_targets, extracts.EXTRACT_MUNICIPAL_TARGETS_SQL, False),
    ("extract_state_targets", extracts.extract_state_targets, extracts.EXTRACT_STATE_TARGETS_SQL, False),
    ("extract_national_targets", extracts.extract_national_targets, extracts.EXTRACT_NATIONAL_TARGETS_SQL, False),
    ("sql_extract", sql.sql_extract, sql.ABOVE_MEAN_MUNICIPALITIES_SQL, False),
    ("preview_rows", extracts.preview_rows, extracts.PREVIEW_ROWS_SQL, True),
    ("preview_extracts", extracts.preview_extracts, extracts.PREVIEW_EXTRACTS_SQL, False),
    ("clean_students", silver.clean_students, silver.CLEAN_STUDENTS_SQL, False),
    ("rate_by_municipality_year", gold.rate_by_municipality_year, gold.RATE_BY_MUNICIPALITY_YEAR_SQL, False),
    ("targets_vs_results", gold.targets_vs_results, gold.TARGETS_VS_RESULTS_SQL, False),
    ("yearly_rate_trend", gold.yearly_rate_trend, gold.YEARLY_RATE_TREND_SQL, True),
    ("rate_by_state_year", indicators.rate_by_state_year, indicators.RATE_BY_STATE_YEAR_SQL, False),
    ("rate_by_network_state", indicators.rate_by_network_state, indicators.RATE_BY_NETWORK_STATE_SQL, False),
    ("rate_rollup", indicators.rate_rollup, indicators.RATE_ROLLUP_SQL, False),
    ("rate_by_network", indicators.rate_by_network, indicators.RATE_BY_NETWORK_SQL, False),
    ("rate_by_school", indicators.rate_by_school, indicators.RATE_BY_SCHOOL_SQL, False),
    ("weighted_rate_by_municipality", indicators.weighted_rate_by_municipality, indicators.WEIGHTED_RATE_BY_MUNICIPALITY_SQL, False),
    ("weighted_rate_by_state", indicators.weighted_rate_by_state, indicators.WEIGHTED_RATE_BY_STATE_SQL, False),
    ("attendance_rate_by_municipality", indicators.attendance_rate_by_municipality, indicators.ATTENDANCE_RATE_BY_MUNICIPALITY_SQL, False),
    ("present_only_rate", indicators.present_only_rate, indicators.PRESENT_ONLY_RATE_SQL, False),
    ("mean_proficiency_by_municipality", indicators.mean_proficiency_by_municipality, indicators.MEAN_PROFICIENCY_BY_MUNICIPALITY_SQL, False),
    ("school_coverage", indicators.school_coverage, indicators.SCHOOL_COVERAGE_SQL, False),
    ("repeat_students", indicators.repeat_students, indicators.REPEAT_STUDENTS_SQL, False),
    ("top_schools_by_rate", indicators.top_schools_by_rate, indicators.TOP_SCHOOLS_BY_RATE_SQL, False),
    ("label_cutoff_consistency", proficiency.label_cutoff_consistency, proficiency.LABEL_CUTOFF_CONSISTENCY_SQL, False),
    ("proficiency_cutoff_estimate", proficiency.proficiency_cutoff_estimate, proficiency.PROFICIENCY_CUTOFF_ESTIMATE_SQL, False),
    ("proficiency_inequality_by_level", proficiency.proficiency_inequality_by_level, proficiency.PROFICIENCY_INEQUALITY_BY_LEVEL_SQL, False),
    ("municipality_code_recovery", recovery.municipality_code_recovery, recovery.MUNICIPALITY_CODE_RECOVERY_SQL, False),
    ("silver_entities", jobs.silver_entities, audits.SILVER_ENTITIES_SQL, False),
    ("municipal_scorecard", panels.municipal_scorecard, panels.MUNICIPAL_SCORECARD_SQL, False),
    ("hybrid_state_indicator", panels.hybrid_state_indicator, panels.HYBRID_STATE_INDICATOR_SQL, False),
    ("quality_report", audits.quality_report, audits.QUALITY_REPORT_SQL, False),
    ("student_null_profile", audits.student_null_profile, audits.STUDENT_NULL_PROFILE_SQL, False),
    ("unmatched_student_count", audits.unmatched_student_count, audits.UNMATCHED_STUDENT_COUNT_SQL, False),
    ("orphan_student_rows", audits.orphan_student_rows, audits.ORPHAN_STUDENT_ROWS_SQL, False),
    ("key_duplicate_rows", audits.key_duplicate_rows, audits.KEY_DUPLICATE_ROWS_SQL, False),
    ("undecoded_codes", audits.undecoded_codes, audits.UNDECODED_CODES_SQL, False),
    ("directory_name_conflicts", audits.directory_name_conflicts, audits.DIRECTORY_NAME_CONFLICTS_SQL, False),
    ("dictionary_conflicts", audits.dictionary_conflicts, audits.DICTIONARY_CONFLICTS_SQL, False),
    ("municipality_key_audit", audits.municipality_key_audit, audits.MUNICIPALITY_KEY_AUDIT_SQL, False),
    ("legacy_code_repair", audits.legacy_code_repair, audits.LEGACY_CODE_REPAIR_SQL, False),
    ("table_volumes", audits.table_volumes, audits.TABLE_VOLUMES_SQL, False),
    ("referential_integrity_check", audits.referential_integrity_check, audits.REFERENTIAL_INTEGRITY_CHECK_SQL, False),
    ("entity_null_profiles", audits.entity_null_profiles, audits.ENTITY_NULL_PROFILES_SQL, False),
    ("target_gap_ranking", targets.target_gap_ranking, targets.TARGET_GAP_RANKING_SQL, False),
    ("target_attainment_by_state", targets.target_attainment_by_state, targets.TARGET_ATTAINMENT_BY_STATE_SQL, False),
    ("rate_year_over_year", targets.rate_year_over_year, targets.RATE_YEAR_OVER_YEAR_SQL, False),
    ("stagnation_detection", targets.stagnation_detection, targets.STAGNATION_DETECTION_SQL, False),
    ("national_target_progress", targets.national_target_progress, targets.NATIONAL_TARGET_PROGRESS_SQL, False),
    ("state_target_progress", targets.state_target_progress, targets.STATE_TARGET_PROGRESS_SQL, False),
    ("targets_unpivot", targets.targets_unpivot, targets.TARGETS_UNPIVOT_SQL, False),
    ("target_monotonicity_check", targets.target_monotonicity_check, targets.TARGET_MONOTONICITY_CHECK_SQL, False),
    ("level_share_check", targets.level_share_check, targets.LEVEL_SHARE_CHECK_SQL, False),
    ("computed_vs_published_rate", targets.computed_vs_published_rate, targets.COMPUTED_VS_PUBLISHED_RATE_SQL, False),
    ("state_computed_vs_published_rate", targets.state_computed_vs_published_rate, targets.STATE_COMPUTED_VS_PUBLISHED_RATE_SQL, False),
    ("validate_events", events.validate_events, events.VALIDATE_EVENTS_SQL, False),
    ("event_quarantine", events.event_quarantine, events.EVENT_QUARANTINE_SQL, False),
    ("stream_land_events", events.stream_land_events, events.STREAM_LAND_EVENTS_SQL, False),
    ("stream_clean_events", events.stream_clean_events, events.STREAM_CLEAN_EVENTS_SQL, False),
    ("late_event_report", events.late_event_report, events.LATE_EVENT_REPORT_SQL, False),
    ("event_duplicate_audit", events.event_duplicate_audit, events.EVENT_DUPLICATE_AUDIT_SQL, False),
    ("event_landing_counts", events.event_landing_counts, events.EVENT_LANDING_COUNTS_SQL, False),
    ("event_counts_hourly", events.event_counts_hourly, events.EVENT_COUNTS_HOURLY_SQL, False),
    ("event_upsert_history", events.event_upsert_history, events.EVENT_UPSERT_HISTORY_SQL, False),
    ("feed_activity", events.feed_activity, events.FEED_ACTIVITY_SQL, False),
    ("event_schema_drift", events.event_schema_drift, events.EVENT_SCHEMA_DRIFT_SQL, False),
    ("student_quality_gate", gate.student_quality_gate, gate.STUDENT_QUALITY_GATE_SQL, False),
    ("event_state_upsert", events.event_state_upsert, events.EVENT_STATE_UPSERT_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, query, sql, ordered):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, source_dir), duck(source_dir), sql, ordered=ordered)
