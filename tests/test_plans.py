"""Query plan tests for large-table scans, shuffles and hot-key handling, with automatic broadcast joins disabled."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortflow import School
from cohortflow.catalog import QUERIES
from cohortflow.plans.academic import trends
from cohortflow.plans.tracing.trace import Trace
from tests.builders import TODAY
from tests.comparison import physical_plan

MANY_IDS = range(1, 601)


@pytest.fixture(autouse=True)
def as_for_large_tables(no_automatic_broadcasts, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def count_scans(plan, table):
    return len(re.findall(rf"FileScan .*/{table}\.parquet", plan))


@pytest.mark.parametrize(
    "name", ["assessment_results", "result_screening", "term_averages"]
)
def test_marks_and_enrolments_are_scanned_once(name, spark, data_dir):
    plan = physical_plan(QUERIES[name](spark, data_dir))
    assert (
        count_scans(plan, "student_results"),
        count_scans(plan, "student_classes"),
    ) == (1, 1)


@pytest.mark.parametrize("name", ["term_averages", "semester_grades"])
def test_marks_are_partially_aggregated_before_first_shuffle(name, spark, data_dir):
    plan = (
        QUERIES[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
    pre_shuffle_plan = plan.partition("/student_results.parquet")[0].rpartition(
        "Exchange"
    )[2]
    assert "partial_sum" in pre_shuffle_plan and "Join" not in pre_shuffle_plan


def test_households_are_built_once(spark, data_dir):
    plans = (
        physical_plan(QUERIES[name](spark, data_dir))
        for name in ("household_segments", "household_children")
    )
    assert [count_scans(plan, "community") for plan in plans] == [4, 4]


def test_relief_files_are_scanned_and_parsed_once(spark, data_dir, intermediate_plans):
    QUERIES["daily_reliefs"](spark, data_dir)
    combined_plans = "".join(intermediate_plans)
    assert (
        combined_plans.count("MapInArrow parse_xml")
        == count_scans(combined_plans, "feed_files")
        == 1
    )


def test_single_case_trace_filters_boardings_to_case_dates(spark, data_dir):
    school = School(spark, data_dir)
    case = school.positive_cases.where(
        "days_prior = 2 AND student_id > 0 AND contact_date_list IS NULL"
    ).limit(1)
    offsets = Trace(school, cases=case).passengers.select(
        F.datediff(F.lit(case.first().contact_date), "session_date")
    )
    assert (
        set()
        < {days_prior for (days_prior,) in offsets.distinct().collect()}
        <= {0, 1, 2}
    )


def test_hot_key_probe_reads_only_sampled_files(spark, school_of, tmp_path):
    marks = school_of(
        student_results=[{"student_id": student_id} for student_id in MANY_IDS]
    ).student_results
    marks.write.option("maxRecordsPerFile", 2).parquet(
        f"{tmp_path}/student_results.parquet"
    )
    sample_df, sample_fraction = School(spark, str(tmp_path)).probe("student_results")
    sampled_files = {
        Path(path).name for (path,) in sample_df.select("_metadata.file_path").collect()
    }
    assert sample_fraction < 0.11 and 8 < len(sampled_files) < 70
    # Corrupt the unsampled files to verify that they are never opened.
    for path in tmp_path.glob("*/*.parquet"):
        if path.name not in sampled_files:
            path.write_bytes(bytes(path.stat().st_size))
    assert sample_df.select("student_id").collect()


def test_bloom_filter_drops_non_cohort_marks_before_aggregation_and_shuffle(
    spark, data_dir
):
    series = trends.cohort_series(School(spark, data_dir), trends.TrendSettings(TODAY))
    plan = series._jdf.queryExecution().executedPlan().toString()
    pre_aggregation_plan = plan.partition("/student_results.parquet")[0].rpartition(
        "partial_sum"
    )[2]
    assert (
        "_bloom_word" in pre_aggregation_plan and "Exchange" not in pre_aggregation_plan
    )
