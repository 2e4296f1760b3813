"""Streaming job for marks entered by teachers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.plans.academic.grades import (
    TERM_KEY,
    TOTAL_COLUMNS,
    term_totals,
    with_average,
)
from cohortflow.plans.people import enrolments_for_matching_years
from cohortflow.sources.school import School
from cohortflow.sources.store import AggregateTable, partition_by_columns
from cohortflow.streaming.runner import start_stream


def _aggregate_term_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    return with_average(totals.groupBy(*TERM_KEY).agg(*sums))


def averages_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    return AggregateTable(
        spark,
        f"{output_dir}/term_averages",
        partition_by_columns("file_year"),
        _aggregate_term_totals,
    )


def track_term_averages(
    school: School, marks: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update term averages. Exact sums are stored alongside them, so each is rounded only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enrolments_df = enrolments_for_matching_years(school, batch_df)
        totals = term_totals(
            school.replacing(student_results=batch_df, student_classes=enrolments_df)
        )
        averages_table(batch_df.sparkSession, output_dir).add(totals, batch_id)

    return start_stream(
        marks,
        process_batch,
        output_dir,
        interval,
        [averages_table(school.spark, output_dir)],
    )
