"""Validate tracing requests and derive their subjects and contact dates."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.dates import parse_date, semester_number
from cohortflow.functions.logic import first_match
from cohortflow.operators.sequences import expand_dates
from cohortflow.sources.schemas import TABLE_SCHEMAS


class Period(NamedTuple):
    """The inclusive bounds of a set of dates as literal columns, and the `semester_number` values of those dates."""

    first: Column
    last: Column
    semesters: list[int]


def create_single_request(
    spark: SparkSession, case_id: int, reported_at: datetime, campus: str, **fields
) -> DataFrame:
    """Create a single-row request DataFrame. `fields` are `positive_cases` columns, such as the subject and dates."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["positive_cases"])
    unknown_fields = sorted(set(fields) - set(schema.names))
    if unknown_fields:
        raise ValueError(f"a tracing request has no {', '.join(unknown_fields)}")
    request = {
        "case_id": case_id,
        "reported_at": reported_at,
        "campus": campus,
        **fields,
    }
    return spark.createDataFrame([request], schema)


def validate_cases(cases: DataFrame) -> DataFrame:
    """Set `problem` for invalid requests, and `subject` and `spans` (inclusive contact date ranges) for valid ones.

    Renames `student_id` to `infected_id` to avoid a collision with the contacts' `student_id` column.
    """
    date_strings = F.array_remove(
        F.transform(F.split("contact_date_list", ","), lambda item: F.trim(item)), ""
    )
    parsed_dates = F.array_distinct(F.transform(date_strings, parse_date))
    end_date = F.col("contact_date")
    lookback_days = F.greatest("days_prior", F.lit(0))
    is_valid_lookback = lookback_days <= F.datediff(
        end_date, F.lit("0001-01-01").cast("date")
    )
    lookback_spans = F.array(
        _date_span(
            F.date_sub(end_date, F.when(is_valid_lookback, lookback_days)), end_date
        )
    )
    spans = F.coalesce(
        F.transform("listed", lambda day: _date_span(day, day)), lookback_spans
    )

    has_date_list = F.isnotnull("contact_date_list")
    subject_by_column = {
        "student_id": "student",
        "staff_id": "staff",
        "year_level": "year_level",
    }
    subject = first_match(
        (F.isnotnull(column), name) for column, name in subject_by_column.items()
    )
    validation_error = first_match(
        [
            (has_date_list & end_date.isNotNull(), "both_date_forms"),
            (~has_date_list & end_date.isNull(), "no_dates"),
            (
                has_date_list
                & ((F.size("listed") == 0) | F.exists("listed", F.isnull)),
                "bad_date_list",
            ),
            (subject.isNull(), "no_subject"),
            (~is_valid_lookback, "bad_look_back"),
        ]
    )
    is_valid = F.isnull("problem")
    return (
        cases.withColumn("listed", parsed_dates)
        .withColumn("problem", validation_error)
        .withColumns(
            {"subject": F.when(is_valid, subject), "spans": F.when(is_valid, spans)}
        )
        .withColumnRenamed("student_id", "infected_id")
        .drop("listed")
    )


def _date_span(first_date: Column, last_date: Column) -> Column:
    return F.struct(first_date.alias("first_date"), last_date.alias("last_date"))


def _requested_spans(validated_cases: DataFrame) -> DataFrame:
    extra_spans = F.transform(
        "extra_sessions.session_date", lambda day: _date_span(day, day)
    )
    return validated_cases.where(F.isnull("problem")).select(
        F.inline(F.flatten(F.array_compact(F.array("spans", extra_spans))))
    )


def contact_period(validated_cases: DataFrame) -> Period:
    """Return the period covering all contact dates and extra session dates of valid requests."""
    semester = F.explode(
        F.sequence(semester_number("first_date"), semester_number("last_date"))
    )
    spans = _requested_spans(validated_cases).withColumn("number", semester)
    # Collect as epoch days, because dates at the calendar limits cannot be passed between Python and the JVM.
    bounds = F.unix_date(F.min("first_date")), F.unix_date(F.max("last_date"))
    *epoch_days, semesters = spans.agg(*bounds, F.collect_set("number")).first()
    return Period(
        *(F.date_from_unix_date(F.lit(day or 0)) for day in epoch_days),
        sorted(semesters),
    )


def requested_dates(validated_cases: DataFrame) -> DataFrame:
    """Return the distinct dates of valid requests as `session_date`. The row count is bounded by the calendar range."""
    dates = expand_dates(
        _requested_spans(validated_cases), "first_date", "last_date", "session_date"
    )
    return dates.select("session_date").distinct()


def explode_contact_dates(validated_cases: DataFrame) -> DataFrame:
    """Explode each valid request into one row per contact date, stored in `session_date`."""
    spans = validated_cases.select("*", F.inline("spans")).drop("spans")
    return expand_dates(spans, "first_date", "last_date", "session_date")


def build_case_dates(validated_cases: DataFrame) -> DataFrame:
    """Return one row per valid case and contact date, and one row with a null date and `problem` per invalid case."""
    case_dates = explode_contact_dates(validated_cases).unionByName(
        validated_cases.where(F.isnotnull("problem")), allowMissingColumns=True
    )
    return case_dates.select("case_id", "session_date", "subject", "problem")
