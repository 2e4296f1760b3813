"""Find wellbeing episodes that stay open during school closures, when staff must call to check on the student."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.intervals import merge_intervals, overlap_join
from cohortflow.plans.attendance.school_days import calendar_spans
from cohortflow.sources.schemas import STUDENT_YEAR_KEY
from cohortflow.sources.school import School

MIN_CLOSURE_DAYS = 7

_BIN_DAYS = 32


def find_episodes_overlapping_closures(
    school: School, as_of: date, min_days: int = MIN_CLOSURE_DAYS
) -> DataFrame:
    """Return one row per episode and overlapping campus closure, with the days of overlap up to `as_of`.

    A closure runs from the day attendance is switched off until the day it is switched on, and must last at least
    `min_days`. An episode includes its closing date and is assigned to the student's campus in the year it opened.
    """
    day_after_as_of = F.unix_date(F.lit(as_of)) + 1
    closed_spans = calendar_spans(school.school_diary).where(~F.col("in_session"))
    closures = merge_intervals(
        closed_spans.withColumns(
            {"start": F.unix_date("switch_date"), "stop": F.unix_date("next_switch")}
        ),
        ["campus"],
    ).where(F.col("stop") - F.col("start") >= min_days)
    capped_closures = closures.withColumns(
        {
            "closed_from": F.date_from_unix_date("start"),
            "reopens_on": F.nullif(F.date_from_unix_date("stop"), F.lit(date.max)),
            # Cap the interval: an open-ended closure runs to `date.max`, but no episode extends past `as_of`.
            "stop": F.least("stop", day_after_as_of),
        }
    )
    campuses = school.student_years.select(*STUDENT_YEAR_KEY, "campus")
    episodes = (
        school.wellbeing_episodes.withColumn("file_year", F.year("opened_on"))
        .join(campuses, STUDENT_YEAR_KEY)
        .withColumns(
            {
                "start": F.unix_date("opened_on"),
                "stop": F.least(F.unix_date("closed_on") + 1, day_after_as_of),
            }
        )
    )
    return overlap_join(episodes, capped_closures, ["campus"], _BIN_DAYS).select(
        "episode_seq",
        "student_id",
        "concern",
        "campus",
        "closed_from",
        "reopens_on",
        (F.col("stop") - F.col("start")).alias("days_open"),
    )
