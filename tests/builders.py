"""Builders for small test tables. All people, addresses and numbers in the tests are fictional."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow import School
from cohortflow.sources.schemas import TABLE_SCHEMAS

# A Wednesday in semester 2.
TODAY = date(2022, 9, 7)
NOW = datetime(2022, 9, 7, 14, 40)

_THIS_SEMESTER = {"file_year": 2022, "file_semester": 2, "class_code": "8SCI"}
_DEFAULTS = {
    "community": {
        "spouse_id": 0,
        "address_id": 0,
        "spouse_flag": False,
        "deceased_flag": False,
    },
    "student_contacts": {
        "contact_type": "SC1",
        "parent_flag": True,
        "normal_mail_flag": True,
    },
    "student_years": {
        "file_year": 2022,
        "campus": "North",
        "year_level": 8,
        "status": "CUR",
    },
    "subject_classes": {
        **_THIS_SEMESTER,
        "campus": "North",
        "file_type": "A",
        "description": "Science",
        "assessment_code": "$MYP",
        "learning_area_code": "SC",
        "normal_year_level": 8,
        "full_year_listed": False,
        "lms_excluded": False,
    },
    "student_classes": _THIS_SEMESTER,
    "student_results": {
        **_THIS_SEMESTER,
        "area_seq": 1,
        "heading": "Term Grade",
        "result_type": "$SACEGrade",
    },
    "timetable": {
        **_THIS_SEMESTER,
        "day_number": 3,
        "period_number": 2,
        "staff_id": 900,
        "time_from": 9 * 3600,
        "time_to": 10 * 3600,
        "attendance_enabled": True,
    },
    "absence_events": {"event_date": TODAY, "recorded_at": NOW},
    "school_diary": {"campus": "North", "entry_date": TODAY, "recorded_at": NOW},
    "positive_cases": {"campus": "North", "reported_at": NOW},
    "interview_slots": {
        "cycle_code": "2022_3",
        "file_year": 2022,
        "session_date": TODAY,
        "staff_id": 900,
    },
    "feed_files": {"campus": "North", "file_name": "delivery", "received_at": NOW},
}
_SERIAL_COLUMNS = {
    "class_seq",
    "timetable_seq",
    "event_seq",
    "entry_seq",
    "case_id",
    "slot_seq",
    "file_id",
}


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(struct.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a source table from partial rows, filling in defaults and auto-incrementing sequence numbers from 1."""
    serial_cols = {TABLE_SCHEMAS[name].split()[0]} & _SERIAL_COLUMNS
    records = [
        {**dict.fromkeys(serial_cols, i), **_DEFAULTS.get(name, {}), **row}
        for i, row in enumerate(rows, start=1)
    ]
    return frame(spark, TABLE_SCHEMAS[name], records)


def school(spark: SparkSession, **tables: Iterable[dict]) -> School:
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    return School(
        spark,
        **{name: table(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS},
    )


def parse_decimals(text: str) -> tuple[Decimal | None, ...]:
    """Parse space-separated decimals, treating `-` as null."""
    return tuple(None if number == "-" else Decimal(number) for number in text.split())


def to_seconds(time_of_day: str) -> int:
    return sum(
        int(part) * unit for part, unit in zip(time_of_day.split(":"), (3600, 60, 1))
    )


def xml_element(name: str, *children: str, **fields: str) -> str:
    return f"<{name}>{''.join(f'<{tag}>{text}</{tag}>' for tag, text in fields.items())}{''.join(children)}</{name}>"


def organiser_file(
    days: dict[str, list[tuple[str, str, str, str]]],
    emails: dict[str, str] | None = None,
) -> str:
    """Build feed XML from (period, class, absent, relief) entries by date and emergency teacher emails by code."""
    tags = ("PeriodCode", "ClassCode", "ReferenceTeacherCode", "ReplacementTeacherCode")
    teachers = [
        xml_element("EmergencyTeacher", Code=code, Email=email)
        for code, email in (emails or {}).items()
    ]
    dates = []
    for date_str, entries in days.items():
        replacements = [
            xml_element("PeriodReplacement", **dict(zip(tags, entry)))
            for entry in entries
        ]
        dates.append(
            xml_element(
                "Date",
                xml_element("PeriodReplacements", *replacements),
                DateString=date_str,
            )
        )
    body = xml_element("EmergencyTeachers", *teachers) + xml_element("Dates", *dates)
    return f'<?xml version="1.0"?>\n<Export xmlns="urn:example:test">{body}</Export>\n'


def term_grades(histories: dict[int, str]) -> dict[str, list[dict]]:
    """Build source rows from each student's letter grades: one per term (`-` if missing), ending at term 2 of 2022."""
    results = []
    for student_id, grades in histories.items():
        for terms_ago, grade in enumerate(reversed(grades.split())):
            year, term = divmod(2022 * 4 + 1 - terms_ago, 4)
            key_fields = {
                "student_id": student_id,
                "file_year": year,
                "file_semester": term // 2 + 1,
            }
            results.append(
                {
                    **key_fields,
                    "result_group": f"$T{term + 1}W9",
                    "result": None if grade == "-" else grade,
                }
            )

    def select_distinct(*columns: str) -> list[dict]:
        return [
            dict(zip(columns, values))
            for values in sorted({tuple(map(row.get, columns)) for row in results})
        ]

    return {
        "community": [{"id": student_id} for student_id in histories],
        "student_years": select_distinct("student_id", "file_year"),
        "subject_classes": select_distinct("file_year", "file_semester"),
        "student_classes": select_distinct("student_id", "file_year", "file_semester"),
        "student_results": results,
    }
