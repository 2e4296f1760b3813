"""School calendar helpers: semesters, terms, day numbers, periods and local times.

Timestamps are local times without a time zone, and a time of day is expressed in seconds since midnight. No function
here reads the system clock or depends on the session time zone.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, as_column
from cohortflow.functions.text import code_in, full_match, whole_number

TERMS_PER_YEAR = 4
LAST_MONTH_OF_SEMESTER_1 = 6

# Latest term with complete results for each month, January to December. Term 4 belongs to the previous year.
COMPLETED_TERM_BY_MONTH = (4, 4, 4, 4, 1, 1, 2, 2, 2, 3, 3, 3)

# The organiser's code for period 1 (tutor group). Its codes for the remaining periods start at 1.
TUTOR_GROUP_PERIOD = "TG"

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def get_semester(day: date) -> tuple[int, int]:
    """Return the year and semester for a date."""
    return day.year, 1 if day.month <= LAST_MONTH_OF_SEMESTER_1 else 2


def get_previous_semester(day: date) -> tuple[int, int]:
    year, semester_of_year = get_semester(day)
    return (year - 1, 2) if semester_of_year == 1 else (year, 1)


def last_completed_term(day: date) -> tuple[int, int]:
    term = COMPLETED_TERM_BY_MONTH[day.month - 1]
    return day.year - (term == TERMS_PER_YEAR), term


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def semester(day: ColumnOrName) -> Column:
    return (F.month(day) > LAST_MONTH_OF_SEMESTER_1).cast("int") + 1


def semester_number(day: ColumnOrName | None = None) -> Column:
    """Return a sequential semester index for `day`, or for `file_year` and `file_semester` if it is omitted."""
    year, semester_of_year = (
        (F.col("file_year"), F.col("file_semester"))
        if day is None
        else (F.year(day), semester(day))
    )
    return year.cast("bigint") * 2 + semester_of_year - 1


def in_semester(year: int, semester_of_year: int) -> Column:
    """Return whether `file_year` and `file_semester` match the given year and semester."""
    return (F.col("file_year") == year) & (F.col("file_semester") == semester_of_year)


def day_number(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: ColumnOrName) -> Column:
    return F.date_format(day, "EEEE")


def is_weekend(day: ColumnOrName) -> Column:
    return day_number(day).isin(0, 6)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def timetable_day(day: ColumnOrName) -> dict[str, Column]:
    """Return the join keys that match a date to its rows in the weekly timetable."""
    return {
        "file_year": F.year(day),
        "file_semester": semester(day),
        "day_number": day_number(day),
    }


def calendar_columns(day: ColumnOrName) -> dict[str, Column]:
    """Derive the calendar columns used in school reports from a date."""
    year = F.year(day)
    semester_of_year = semester(day)
    completed_term = F.element_at(F.lit(list(COMPLETED_TERM_BY_MONTH)), F.month(day))
    return {
        "file_year": year,
        "file_semester": semester_of_year,
        "term": F.quarter(day),
        "day_number": day_number(day),
        "day_name": day_name(day),
        "completed_year": year - (completed_term == TERMS_PER_YEAR).cast("int"),
        "completed_term": completed_term,
        "previous_year": year - (semester_of_year == 1).cast("int"),
        "previous_semester": 3 - semester_of_year,
    }


def term_rank(year: int | Column, term: int | Column, first_year: int) -> int | Column:
    """Return a sequential term index, starting at 1 for term 1 of `first_year`. Accepts integers or columns."""
    return (year - first_year) * TERMS_PER_YEAR + term


def term_from_rank(rank: ColumnOrName, first_year: int) -> dict[str, Column]:
    """Convert a `term_rank` back to year and term columns."""
    elapsed_terms = as_column(rank) - 1
    return {
        "file_year": F.floor(elapsed_terms / TERMS_PER_YEAR).cast("int") + first_year,
        "term": elapsed_terms % TERMS_PER_YEAR + 1,
    }


def decode_period(period_code: ColumnOrName) -> Column:
    """Convert an organiser period code to a timetable period number, or null if the code is invalid."""
    return F.when(code_in(period_code, TUTOR_GROUP_PERIOD), 1).otherwise(
        whole_number(F.rtrim(period_code), 2) + 1
    )


def encode_period(period: ColumnOrName) -> Column:
    period = as_column(period)
    return F.when(period == 1, TUTOR_GROUP_PERIOD).otherwise(
        (period.cast("bigint") - 1).cast("string")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.when(full_match(text, _ISO_DATE), as_column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null for invalid input."""
    return F.when(
        full_match(text, _ISO_DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
        as_column(text).try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_to_minutes(time_of_day: ColumnOrName) -> Column:
    return F.floor(as_column(time_of_day) / 60).cast("int")


def minute_of_day(moment: ColumnOrName) -> Column:
    return F.hour(moment) * 60 + F.minute(moment)


def add_minutes(moment: ColumnOrName, minutes: int | Column) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), moment)


def make_minute_timestamp(day: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and a time of day into a timestamp truncated to the minute."""
    return add_minutes(
        as_column(day).cast("timestamp_ntz"), seconds_to_minutes(time_of_day)
    )


def twelve_hour_label(moment: ColumnOrName) -> Column:
    """Format a timestamp as a 12-hour time, e.g. 04:10_PM."""
    hour = F.hour(moment)
    am_pm_suffix = F.when(hour < 12, "_AM").when(hour >= 12, "_PM")
    return F.concat(
        F.format_string("%02d:%02d", (hour + 11) % 12 + 1, F.minute(moment)),
        am_pm_suffix,
    )


def active_as_of(end_time: ColumnOrName, moment: ColumnOrName) -> Column:
    """Return whether `end_time` is null or after `moment`. Pass dates to compare at day granularity."""
    end_time = as_column(end_time)
    return end_time.isNull() | (end_time > as_column(moment))
