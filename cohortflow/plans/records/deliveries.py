"""Data quality report for delivered files, used to request corrections from their senders."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.joins import salted_join
from cohortflow.plans.families.interviews import parse_call_priorities
from cohortflow.plans.records.imports import parse_applications, parse_avatar_uploads
from cohortflow.plans.reliefs.organiser import parse_organiser_files
from cohortflow.plans.tracing.buses import parse_boardings
from cohortflow.sources.feeds import FILE_COLUMNS
from cohortflow.workspace import materialize


def build_delivery_report(files: DataFrame) -> DataFrame:
    """Return one row per file with its `problem`, line counts (delimited files only) and duplicate status.

    A duplicate has the same feed, campus and content as a file received earlier. `repeat_of` holds the original's ID.
    """
    parsed_lines = (
        parse(files)
        for parse in (parse_boardings, parse_call_priorities, parse_avatar_uploads)
    )
    line_counts = (
        reduce(
            DataFrame.union,
            (lines.select("file_id", "accepted") for lines in parsed_lines),
        )
        .groupBy("file_id")
        .agg(
            F.count_if("accepted").alias("accepted_lines"),
            F.count_if(~F.col("accepted")).alias("rejected_lines"),
        )
    )
    file_errors = (
        parse(files).select("file_id", "problem")
        for parse in (parse_organiser_files, parse_applications)
    )

    # Compare hashes to avoid shuffling file contents.
    dedup_key = ["feed", "campus", "digest"]
    digest = F.when(F.col("content") != "", F.sha2("content", 256)).alias("digest")
    deliveries = materialize(files.select(*FILE_COLUMNS, "feed", digest))
    first_file_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
        "original"
    )
    return (
        salted_join(
            deliveries,
            deliveries.groupBy(*dedup_key).agg(first_file_id),
            dedup_key,
            ["file_id"],
            "left",
        )
        .join(line_counts, "file_id", "left")
        .join(reduce(DataFrame.union, file_errors).dropna(), "file_id", "left")
        .select(
            "file_id",
            "feed",
            "campus",
            "file_name",
            F.when(F.isnull("digest"), "empty")
            .otherwise(F.col("problem"))
            .alias("problem"),
            "accepted_lines",
            "rejected_lines",
            F.when(F.col("original") != F.col("file_id"), F.col("original")).alias(
                "repeat_of"
            ),
        )
    )
