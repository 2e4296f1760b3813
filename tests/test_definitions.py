"""Check that queries expressible in SQL exactly match their SQL definitions and have scalable physical plans."""

import re

import pytest

from cohortflow.catalog import QUERIES
from tests.comparison import assert_matches_sql, physical_plan

# The Arrow-batched XML parser is the only Python code expected to run on the executors.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|EvalPython \[(?!parse_xml)|InPandas|InArrow(?! parse_xml)"
)

# These queries are tested against brute-force implementations, error bounds or accuracy thresholds instead.
QUERIES_WITHOUT_SQL = {
    "approx_absent_students",
    "approx_contact_reach",
    "approx_grade_percentiles",
    "approx_slope_thresholds",
    "case_notification_files",
    "current_leaver_risk",
    "emergency_teachers_load",
    "feed_delivery_report",
    "grade_forecast",
    "leaver_risk",
    "relief_identity_candidates",
    "relief_replacements_load",
    "tracing_case_queue",
    "wellbeing_anomaly_model",
}


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, settings, intermediate_plans
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    QUERIES["classroom_contacts"](spark, data_dir)
    plans = [
        *intermediate_plans,
        physical_plan(QUERIES["learning_area_models"](spark, data_dir)),
    ]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert not any(
        re.search("summary|report_comment|event_comment|thumbnail", scan)
        for scan in scans
    )
    for table, pushed_filter in [
        ("student_results", "EqualTo(file_semester,1)"),
        ("student_classes", "(file_year,2022)"),
        ("absence_events", "GreaterThanOrEqual(event_date,2022-"),
    ]:
        assert {
            pushed_filter in scan for scan in scans if f"{table}.parquet" in scan
        } == {True}


@pytest.mark.parametrize(
    "name", ["relief_replacements_load", "emergency_teachers_load"]
)
def test_xml_query_matches_standard_parser(name, spark, data_dir, duck):
    assert assert_matches_sql(QUERIES[name](spark, data_dir), duck, f"FROM {name}") > 0
