"""Tests for reading feed files too large to load as a single value. All files, valid or corrupt, are synthetic."""

import gzip
import tracemalloc
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cohortflow.plans.reliefs import organiser
from cohortflow.sources import feeds, xml_scan
from tests import brute_force
from tests.builders import TODAY, organiser_file
from tests.comparison import assert_same_rows, physical_plan, collect_sorted


def year_of_reliefs(entries_per_day):
    days = (date(2022, 1, 1) + timedelta(days=offset) for offset in range(365))
    entries = [(str(i % 7), f"Class {i}", "AB", "CD") for i in range(entries_per_day)]
    return organiser_file(
        {f"{day.day}/{day:%m/%Y}": entries for day in days}, {"CD": "cd@school.example"}
    )


def test_reading_one_day_of_large_file_bounds_memory_and_skips_other_days(
    tmp_path, monkeypatch
):
    path = tmp_path / "year.xml"
    finish_calls = []
    original_finish = xml_scan._RecordExtractor._finish_record
    path.write_text(year_of_reliefs(390))
    assert path.stat().st_size > 27e6

    def read_rows():
        return list(
            xml_scan.read_records(
                lambda: path.open("rb"),
                organiser.LAYOUT,
                lambda day: day in (TODAY, None),
            )
        )

    monkeypatch.setattr(
        xml_scan._RecordExtractor,
        "_finish_record",
        lambda *args: finish_calls.append(original_finish(*args)),
    )
    tracemalloc.start()
    try:
        rows, (_, peak_bytes) = read_rows(), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(rows) == len(finish_calls) == 391 and peak_bytes < 2e6

    path.write_bytes(path.read_bytes()[:-5])
    assert [row[:3] for row in read_rows()] == [("ill_formed", None, None)]


@pytest.fixture
def xml_folder(tmp_path):
    """Write sample XML files and return the folder path and a mapping of file names to uncompressed contents."""
    contents = {
        "year [1] 100%.xml": year_of_reliefs(2),
        "cut.xml": year_of_reliefs(1)[:-9],
        "packed.xml.gz": "",
    }
    folder = tmp_path / "in"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    contents["packed.xml.gz"] = organiser_file(
        {"7/09/2022": [("TG", "9Français", "", "")]}
    )
    (folder / "packed.xml.gz").write_bytes(
        gzip.compress(contents["packed.xml.gz"].encode())
    )
    return str(folder), contents


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("record_date = DATE '2022-09-07'", 3),
        ("record_date > DATE '2022-09-07' AND record_date <= DATE '2022-09-10'", 6),
        ("record_date IN (DATE '2022-01-01', DATE '2022-12-31', NULL)", 4),
    ],
)
def test_date_filters_are_pushed_down_to_xml_source(
    spark, xml_folder, condition, expected
):
    filtered_df = xml_scan.read_xml(spark, organiser.LAYOUT, [xml_folder[0]]).where(
        condition
    )
    assert len(filtered_df.collect()) == expected
    assert "Filter " not in physical_plan(filtered_df)


def test_parsing_listed_folder_returns_requested_dates_and_all_errors(
    spark, xml_folder
):
    folder, contents = xml_folder
    listing = feeds.list_feed_folder(spark, folder, organiser.RELIEF_FEED)
    records = organiser.parse_organiser_files(listing, (TODAY, TODAY)).withColumn(
        "file_id", F.col("file_name")
    )
    expected = [
        row for row in brute_force.replacements(contents.items()) if row[1] == TODAY
    ]
    assert_same_rows(organiser.replacements(records), expected)
    assert_same_rows(
        organiser.emergency_teachers(records),
        brute_force.parse_emergency_teachers(contents.items()),
    )
    assert collect_sorted(records.select("file_name", "problem").dropna()) == [
        ("cut.xml", "ill_formed")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    lines = [
        f"{i},Zoë,{'x' * (i % 90 if i % 700 else 9_000)}" if i % 11 else ""
        for i in range(3_000)
    ]
    contents = {
        "week {1}, *.csv": "header\r\n"
        + "".join(line + ["\n", "\r\n"][i % 2] for i, line in enumerate(lines)),
        "cut.csv": "header\na\rb\r\r\nc\r",
        "marked.csv": "\ufeffheader\r\nd\r\ne\r",
        "header.csv": "header",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    settings({"spark.sql.files.maxPartitionBytes": "8000"})
    assert spark.read.text(f"{tmp_path}/week*").rdd.getNumPartitions() > 15

    split_df = feeds.read_data_lines(
        feeds.list_feed_folder(spark, f"{tmp_path}/*.csv", "bus", "North"), "bus"
    )
    whole_file_df = feeds.read_data_lines(
        feeds.read_feed_folder(spark, f"{tmp_path}/*.csv", "bus", "North"), "bus"
    )
    assert_same_rows(split_df, whole_file_df)
    expected = [(number, line) for number, line in enumerate(lines, start=2) if line]
    assert (
        collect_sorted(split_df.where("file_name LIKE 'week%'"), "line_number", "line")
        == expected
    )
    assert feeds.read_data_lines(
        feeds.list_feed_folder(spark, str(tmp_path), "call"), "bus"
    ).isEmpty()


def test_detects_encoding_per_file_and_isolates_corrupt_files(spark, tmp_path):
    def encode_xml(declared_encoding, actual_encoding):
        text = organiser_file({"7/09/2022": [("TG", "9Français €", "", "")]})
        return text.replace('"1.0"', f'"1.0" encoding="{declared_encoding}"').encode(
            actual_encoding
        )

    readable_files = {
        "windows.xml": encode_xml("windows-1252", "cp1252"),
        "wide.xml": encode_xml("utf-16", "utf-16"),
        "wrongly declared.xml": encode_xml("utf-16", "utf-8"),
        "marked.xml.gz": gzip.compress(encode_xml("utf-8", "utf-8-sig")),
    }
    compressed = readable_files["marked.xml.gz"]
    corrupt_files = {
        "cut.xml.gz": compressed[:-4],
        "altered.xml.gz": compressed[:30] + bytes(9) + compressed[39:],
        "plain.xml.gz": readable_files["windows.xml"],
        "unknown.xml": encode_xml("no-such-thing", "cp1252"),
        "unreadable.xml": encode_xml("shift_jis", "cp1252"),
    }
    for name, content in {**readable_files, **corrupt_files}.items():
        (tmp_path / name).write_bytes(content)
    records = organiser.parse_organiser_files(
        feeds.list_feed_folder(spark, str(tmp_path), organiser.RELIEF_FEED)
    )
    expected = [(name, None, "9Français €") for name in readable_files] + [
        (name, "ill_formed", None) for name in corrupt_files
    ]
    assert_same_rows(records.select("file_name", "problem", "class_code"), expected)


def test_read_records_propagates_filesystem_errors():
    def raise_io_error():
        raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        list(xml_scan.read_records(raise_io_error, organiser.LAYOUT, lambda day: True))
