"""Tests for the feed file loaders. All malformed lines and documents are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cohortflow.catalog import QUERIES
from cohortflow.definitions import build_sql
from cohortflow.plans.families.interviews import CALL_FIELDS, parse_call_priorities
from cohortflow.plans.records.deliveries import build_delivery_report
from cohortflow.plans.reliefs import organiser
from cohortflow.plans.tracing import buses
from cohortflow.sources.feeds import read_feed_folder
from tests import brute_force, builders
from tests.builders import organiser_file
from tests.comparison import assert_same_rows, collect_sorted

TIME = "2022-09-07 07:30:00"
BOARDED_AT = datetime(2022, 9, 7, 7, 30)


@pytest.fixture
def files(spark):
    return lambda feed, *contents: builders.table(
        spark, "feed_files", [{"feed": feed, "content": c} for c in contents]
    )


def test_parse_boardings_accepts_valid_and_rejects_malformed_lines(files):
    valid_lines = {
        f'1,"Lee, ""Bo""",AM,Park,{TIME},3.8': (
            1,
            'Lee, "Bo"',
            "AM",
            "Park",
            BOARDED_AT,
            Decimal("3.80"),
        ),
        f'"02","", AM ,,"{TIME}",': (2, None, " AM ", None, BOARDED_AT, None),
        f'3,"""",#1,a\\b\rc,{TIME},0': (
            3,
            '"',
            "#1",
            "a\\b\rc",
            BOARDED_AT,
            Decimal(0),
        ),
        f'4,"{"x," * 20_000}",AM,"\\",{TIME},""': (
            4,
            "x," * 20_000,
            "AM",
            "\\",
            BOARDED_AT,
            None,
        ),
    }
    malformed_lines = [
        f"1,A,AM,Park,{TIME}",
        f"1,A,AM,Park,{TIME},1,",
        f'1,A"B,AM,Park,{TIME},1',
        f'1,"A"B,AM,Park,{TIME},1',
        f" 1,A,AM,Park,{TIME},1",
        f"1,A,,Park,{TIME},1",
        "1,A,AM,Park,2022-02-30 07:30:00,1",
        f"1,A,AM,Park,{TIME},1.234",
        f"1,A,AM,Park,{TIME},-1",
        " ",
        '1,"cut sh',
    ]
    content = (
        "\r\n".join(["header", *valid_lines, ""]) + "\n" + "\n".join(malformed_lines)
    )
    parsed_df = buses.parse_boardings(files("bus", content, "", None, "only a header"))
    expected = [(True, *row, None) for row in valid_lines.values()] + [
        (False, *[None] * 6, line) for line in malformed_lines
    ]
    assert_same_rows(
        parsed_df.select("accepted", *buses.BOARDING_FIELDS, "raw_line"), expected
    )


def test_parse_call_priorities_accepts_valid_and_rejects_malformed_lines(files):
    malformed_lines = [
        "1\t2\t555",
        "1\t2\t\t1",
        "1\tx\t555\t1",
        "1\t2\t555\t1 2",
        "1\t2\t555\t1234567890",
    ]
    parsed_df = parse_call_priorities(
        files(
            "call", "\n".join(["header", '1\t2\t "555" \t\t 0\t1 \t', *malformed_lines])
        )
    )
    expected = [(1, 2, ' "555" ', 1, None)] + [
        (None, None, None, None, line) for line in malformed_lines
    ]
    assert_same_rows(parsed_df.select(*CALL_FIELDS, "raw_line"), expected)


def test_load_boardings_from_folder_is_idempotent(spark, tmp_path, out):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "week.csv").write_bytes(
        f"header\r\n1,Zoë,AM,,{TIME},\r\n1,Zoë,AM,,{TIME},\r\nnonsense\r\n".encode()
    )
    files_df = read_feed_folder(spark, str(folder), buses.BUS_FEED, "North")
    accepted_df, rejected_df = buses.load_boardings(files_df, out)
    assert collect_sorted(accepted_df, "campus", "name") == [("North", "Zoë")] * 2
    assert collect_sorted(rejected_df, "file_name", "line_number", "raw_line") == [
        ("week.csv", 4, "nonsense")
    ]
    assert [df.count() for df in buses.load_boardings(files_df, out)] == [0, 0]


def test_organiser_fields_are_decoded_trimmed_and_truncated(files):
    entry = (" TG\n", "9Fran&#231;ais &amp; Culture", "Mc<b>X</b>!", "<![CDATA[a<b]]>")
    entries_by_date = {
        "7/09/2022": [entry, entry],
        "31/02/2022": [entry],
        "7/9/2022": [entry],
        "2022-09-07": [entry],
    }
    replacements_df = organiser.replacements(
        organiser.parse_organiser_files(
            files("relief", organiser_file(entries_by_date))
        )
    )
    assert collect_sorted(replacements_df) == [
        (1, date(2022, 9, 7), "TG", "9Français & Cul", "McX!", "a<b")
    ]


def test_only_well_formed_xml_is_parsed(files):
    valid_xml = organiser_file(
        {"07/09/2022": [("1", "8SCI", "AB", "CD")]}, {"CD": " Cd@School.Example "}
    )
    date_element = "<DateString>07/09/2022</DateString>"
    valid_variants = [
        valid_xml + "<!-- end --> <?done?>\n",
        valid_xml.replace("<Export", "<!-- <Old></Old> --><Export"),
        valid_xml.replace(
            "<ClassCode>",
            '<ClassCode kind="x">8ART</ClassCode><Note><ClassCode/></Note><ClassCode>',
        ),
        valid_xml.replace("<Dates>", "<Dates/><Dates><Date/>"),
        "<Export/>",
        valid_xml.replace(date_element, "").replace(
            "</Date>", f"{date_element}<DateString>1/01/2000</DateString></Date>"
        ),
        valid_xml.replace(date_element, ""),
        valid_xml.replace(
            "<Export", '<!DOCTYPE Export [<!ENTITY ab "XY">]><Export'
        ).replace("AB", "&ab;"),
        valid_xml.replace("<Dates>", "<Previous><Export>7</Export></Previous><Dates>"),
        valid_xml.replace(
            "<Dates>", "<!-- </Export> --><Note><![CDATA[</Export>]]></Note><Dates>"
        ),
        "\ufeff" + valid_xml.replace('"1.0"', '"1.0" encoding="utf-16"'),
    ]
    malformed = [
        valid_xml[:-3],
        valid_xml[: valid_xml.index("</Dates>")],
        valid_xml * 2,
        valid_xml + "x",
        valid_xml.replace("AB", "A&B"),
        " ",
    ]
    malformed += [
        "<Export/>junk",
        valid_xml.replace("<Dates>", "<q:x/><Dates>"),
        valid_xml.replace("AB", "A\0"),
    ]
    malformed += [
        valid_xml.replace(
            "<Export", '<!DOCTYPE Export SYSTEM "elsewhere"><Export'
        ).replace("AB", "&ab;")
    ]
    contents = [valid_xml, *valid_variants, *malformed, "", None]
    parsed_df = organiser.parse_organiser_files(files("relief", *contents))
    errors_by_file = dict(
        collect_sorted(parsed_df.select("file_id", "problem").dropna())
    )
    errors = [errors_by_file.get(file_id) for file_id in range(1, len(contents) + 1)]
    assert errors == [None] * 12 + ["ill_formed"] * 10 + ["empty"] * 2
    assert [error is None for error in errors] == [
        brute_force.parse_xml(text) is not None for text in contents
    ]
    numbered_contents = list(enumerate(contents, start=1))
    assert_same_rows(
        organiser.replacements(parsed_df), brute_force.replacements(numbered_contents)
    )
    assert_same_rows(
        organiser.emergency_teachers(parsed_df),
        brute_force.parse_emergency_teachers(numbered_contents),
    )
    assert (
        not organiser.emergency_teachers(parsed_df, "other.example")
        .where("school_email")
        .count()
    )


def test_delivery_report(school_of):
    uploads = "header\n1,2,abc\nnonsense"
    deliveries = [
        {"feed": "avatar", "content": uploads},
        {"feed": "avatar", "content": uploads, "received_at": datetime(2022, 1, 1)},
        {"feed": "avatar", "content": uploads, "campus": "South"},
        {"feed": "relief", "content": "<cut"},
        {"feed": "bus", "content": None},
        {"feed": "bus", "content": None},
    ]
    report_df = build_delivery_report(school_of(feed_files=deliveries).feed_files).drop(
        "feed", "campus", "file_name"
    )
    assert collect_sorted(report_df) == [
        (1, None, 1, 1, 2),
        (2, None, 1, 1, None),
        (3, None, 1, 1, None),
        (4, "ill_formed", None, None, None),
        (5, "empty", None, None, None),
        (6, "empty", None, None, None),
    ]


def test_delivery_report_accounts_for_every_file_and_line(spark, data_dir, duck):
    report_rows = QUERIES["feed_delivery_report"](spark, data_dir).fillna(0).collect()
    delimited_lines_sql = f"SELECT file_id FROM ({build_sql('feed_lines')}) WHERE feed IN ('bus', 'call', 'avatar')"
    line_counts = Counter(
        file_id for (file_id,) in duck.sql(delimited_lines_sql).fetchall()
    )
    expected = [
        (file_id, line_counts[file_id])
        for (file_id,) in duck.sql("SELECT file_id FROM feed_files").fetchall()
    ]
    assert_same_rows(
        [(row.file_id, row.accepted_lines + row.rejected_lines) for row in report_rows],
        expected,
    )
