"""Parse and load the bus operator's weekly CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import parse_timestamp, timestamp_ntz_literal
from cohortflow.functions.logic import present
from cohortflow.functions.numeric import to_fixed_decimal
from cohortflow.functions.text import full_match, whole_number
from cohortflow.operators.columns import evaluate_once
from cohortflow.sources.feeds import (
    LINE_KEY,
    validate_lines,
    parse_csv_fields,
    read_data_lines,
    quarantine_lines,
)
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import concurrently, materialize

BUS_FEED = "bus"
BOARDING_FIELDS = ["student_id", "name", "trip", "stop", "boarded_at", "price"]
RIDE_KEY = ["campus", "trip", "session_date"]


def parse_boardings(files: DataFrame) -> DataFrame:
    """Parse bus files into one row per line, with typed boarding fields if `accepted` and `raw_line` otherwise."""
    lines = evaluate_once(
        read_data_lines(files, BUS_FEED),
        text=parse_csv_fields("line", *BOARDING_FIELDS),
    )
    raw_fields = F.col("text")
    typed_fields = {
        "student_id": whole_number(raw_fields["student_id"]),
        "name": raw_fields["name"],
        "trip": raw_fields["trip"],
        "stop": raw_fields["stop"],
        "boarded_at": parse_timestamp(raw_fields["boarded_at"]),
        "price": F.when(
            full_match(raw_fields["price"], r"[0-9]{1,8}(\.[0-9]{1,2})?"),
            to_fixed_decimal(raw_fields["price"]),
        ),
    }
    has_required_fields = present("student_id", "trip", "boarded_at")
    return validate_lines(
        lines,
        typed_fields,
        has_required_fields & (raw_fields["price"].isNull() | F.isnotnull("price")),
    )


def boardings_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/boardings", partition_by_month("boarded_at")
    )


def passengers(
    source: DataFrame | StoredTable,
    dates: DataFrame,
    received_by: datetime | None = None,
) -> DataFrame:
    """Return the students on each ride (campus, trip and date) for the distinct `session_date` values in `dates`.

    The source is either bus files or a boardings table. Table reads are pruned to the partitions for those dates.
    """
    if isinstance(source, StoredTable):
        boardings = source.read(
            source.partitions_of(
                dates.select(F.col("session_date").alias("boarded_at"))
            )
        )
    else:
        boardings = parse_boardings(source).where("accepted")
    if received_by is not None:
        boardings = boardings.where(
            F.col("received_at") <= timestamp_ntz_literal(received_by)
        )
    dated_boardings = boardings.withColumn(
        "session_date", F.col("boarded_at").cast("date")
    )
    return (
        dated_boardings.join(F.broadcast(dates), "session_date", "left_semi")
        .select(*RIDE_KEY, "student_id")
        .distinct()
    )


def load_boardings(files: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load valid lines into `boardings` and invalid lines into `quarantine`. Return the rows inserted into each."""
    lines = materialize(parse_boardings(files))
    table = boardings_table(files.sparkSession, output_dir)
    accepted = lines.where("accepted").select(*LINE_KEY, "campus", *BOARDING_FIELDS)
    return concurrently(
        files.sparkSession,
        lambda: table.insert_unseen(accepted, LINE_KEY),
        lambda: quarantine_lines(lines, f"{output_dir}/quarantine"),
    )
