"""Standard-library reference implementations of exact rounding and XML feed parsing, used to verify the Spark jobs."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from xml.etree import ElementTree

import pyarrow as pa

_TEXT = pa.string()
_PARSED_XML_SCHEMAS = {
    "relief_replacements_load": pa.schema(
        {
            "file_id": pa.int64(),
            "relief_date": pa.date32(),
            **dict.fromkeys(
                [
                    "period_code",
                    "class_code",
                    "absent_teacher_code",
                    "relief_teacher_code",
                ],
                _TEXT,
            ),
        }
    ),
    "emergency_teachers_load": pa.schema(
        {
            "file_id": pa.int64(),
            **dict.fromkeys(["code", "first_name", "last_name", "email"], _TEXT),
            "listings": pa.int64(),
            "school_email": pa.bool_(),
        }
    ),
    "accepted_applications": pa.schema(
        {"file_id": pa.int64(), "student_id": pa.int64(), "medicare_no": _TEXT}
    ),
}


def round_to_two_decimals(value: Fraction | Decimal | int) -> Decimal:
    """Round to two decimal places using exact arithmetic, with ties rounded away from zero."""
    hundredths = int(abs(Fraction(value)) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def parse_xml(content: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(content or "")
    except ElementTree.ParseError:
        return None


def _find_all(
    parent: ElementTree.Element | None, path: str
) -> list[ElementTree.Element]:
    return (
        []
        if parent is None
        else parent.findall("/".join("{*}" + tag for tag in path.split("/")))
    )


def _child_text(parent: ElementTree.Element, tag: str) -> str:
    child = parent.find("{*}" + tag)
    return "" if child is None else "".join(child.itertext())


def _trimmed_fields(parent: ElementTree.Element, *tags: str) -> list[str]:
    return [_child_text(parent, tag).strip(" \t\r\n") for tag in tags]


def _parse_date(date_str: str) -> date | None:
    try:
        return (
            datetime.strptime(date_str, "%d/%m/%Y").date()
            if re.fullmatch(r"\d\d?/\d\d/\d{4}", date_str)
            else None
        )
    except ValueError:
        return None


def replacements(files: list[tuple[int, str]]) -> set[tuple]:
    rows = set()
    for file_id, content in files:
        for date_node in _find_all(parse_xml(content), "Dates/Date"):
            relief_date = _parse_date(*_trimmed_fields(date_node, "DateString"))
            for entry in _find_all(
                date_node if relief_date else None,
                "PeriodReplacements/PeriodReplacement",
            ):
                period, class_code = _trimmed_fields(entry, "PeriodCode", "ClassCode")
                teacher_codes = _trimmed_fields(
                    entry, "ReferenceTeacherCode", "ReplacementTeacherCode"
                )
                rows.add(
                    (file_id, relief_date, period, class_code[:15], *teacher_codes)
                )
    return rows


def parse_emergency_teachers(files: list[tuple[int, str]]) -> list[tuple]:
    listing_counts = Counter(
        (file_id, *_trimmed_fields(entry, "Code", "FirstName", "LastName", "Email"))
        for file_id, content in files
        for entry in _find_all(parse_xml(content), "EmergencyTeachers/EmergencyTeacher")
    )
    return [
        (*row, count, row[-1].lower().endswith("@school.example"))
        for row, count in listing_counts.items()
    ]


def accepted_applications(files: list[tuple[int, str]]) -> list[tuple]:
    rows = []
    for file_id, content in files:
        root = parse_xml(content)
        student_ids = [
            _child_text(student, "FutureID")
            for student in _find_all(root, "Students/Student")
        ]
        medicare_numbers = [
            _child_text(node, "FieldData")[:20]
            for node in _find_all(root, "CustomNodes/CustomNode")
            if _child_text(node, "FieldName").rstrip(" ").lower() == "medicarenumber"
        ]
        if (
            len(student_ids) == 1
            and re.fullmatch("[0-9]{1,18}", student_ids[0])
            and len(medicare_numbers) <= 1
        ):
            rows.append(
                (
                    file_id,
                    int(student_ids[0]),
                    medicare_numbers[0] if medicare_numbers else None,
                )
            )
    return rows


def add_parsed_xml(connection) -> None:
    """Register the parsed XML feeds as DuckDB tables, since the SQL definitions cannot parse the XML themselves."""

    def fetch_files(feed: str) -> list[tuple[int, str]]:
        return connection.sql(
            f"SELECT file_id, content FROM feed_files WHERE feed = '{feed}'"
        ).fetchall()

    relief_files = fetch_files("relief")
    parsed = (
        replacements(relief_files),
        parse_emergency_teachers(relief_files),
        accepted_applications(fetch_files("application")),
    )
    for (name, schema), rows in zip(_PARSED_XML_SCHEMAS.items(), parsed):
        connection.register(
            name,
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
        )
