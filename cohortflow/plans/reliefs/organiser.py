"""Parse organiser XML files, each containing an emergency teacher directory and replacements for any number of days."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.xml_scan import RecordSpec, XmlLayout, scan_xml

RELIEF_FEED = "relief"
SCHOOL_DOMAIN = "school.example"

# The timetable truncates class codes to this length; the organiser does not.
CLASS_CODE_LENGTH = 15

# Each spec gives the path of a repeated element and maps column names to its child elements.
TEACHER = RecordSpec(
    "teacher",
    "EmergencyTeachers/EmergencyTeacher",
    {
        "code": "Code",
        "first_name": "FirstName",
        "last_name": "LastName",
        "email": "Email",
    },
)
REPLACEMENT = RecordSpec(
    "replacement",
    "Dates/Date/PeriodReplacements/PeriodReplacement",
    {
        "period_code": "PeriodCode",
        "class_code": "ClassCode",
        "absent_teacher_code": "ReferenceTeacherCode",
        "relief_teacher_code": "ReplacementTeacherCode",
    },
)

_WHITE_SPACE = " \t\r\n"
_DATE_PATTERN = re.compile("([0-9]{1,2})/([0-9]{2})/([0-9]{4})")


def read_date(text: str) -> date | None:
    """Parse a date in d/MM/yyyy format, returning None if it is malformed or invalid."""
    date_match = _DATE_PATTERN.fullmatch(text.strip(_WHITE_SPACE))
    try:
        return date_match and date(*map(int, reversed(date_match.groups())))
    except ValueError:
        return None


LAYOUT = XmlLayout(
    "organiser", [TEACHER, REPLACEMENT], "Dates/Date", "DateString", read_date
)


def parse_organiser_files(
    files: DataFrame, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Parse relief files into trimmed records labelled by `kind`, plus one `problem` row per unreadable file.

    If `dates` gives an inclusive range, replacements outside it are skipped during the scan.
    """
    records = scan_xml(files.where(F.col("feed") == RELIEF_FEED), LAYOUT, dates)
    trimmed = records.withColumns(
        {name: F.btrim(name, F.lit(_WHITE_SPACE)) for name in LAYOUT.fields}
    )
    return trimmed.withColumn(
        "class_code", F.substring("class_code", 1, CLASS_CODE_LENGTH)
    )


def filter_records_by_kind(records: DataFrame, spec: RecordSpec) -> DataFrame:
    return records.where(F.col("kind") == spec.name)


def replacements(records: DataFrame) -> DataFrame:
    """Return the distinct replacements in each file."""
    relief_date = F.col("record_date").alias("relief_date")
    return (
        filter_records_by_kind(records, REPLACEMENT)
        .select("file_id", relief_date, *REPLACEMENT.fields)
        .distinct()
    )


def emergency_teachers(
    records: DataFrame, school_domain: str = SCHOOL_DOMAIN
) -> DataFrame:
    """Return distinct emergency teachers per file. Only those with a `school_email` can be matched to the community."""
    return (
        filter_records_by_kind(records, TEACHER)
        .groupBy("file_id", *TEACHER.fields)
        .agg(F.count("*").alias("listings"))
        .withColumn(
            "school_email", F.lower("email").endswith(f"@{school_domain.lower()}")
        )
    )
