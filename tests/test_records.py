"""Tests for the record import and photo extract jobs. All health card numbers are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortflow.plans.records import imports, photos
from cohortflow.sources.store import StoredTable
from tests.builders import xml_element
from tests.comparison import collect_sorted


def test_sync_avatars_upserts_latest_upload_including_nulls(spark, school_of, out):
    school = school_of(
        community=[
            {"id": user_id, "avatar_file_id": 5, "avatar_file_uuid": "old"}
            for user_id in (1, 2)
        ],
        feed_files=[
            {"feed": "avatar", "content": "header\n1,7,b\n1,8,\n1,9,x,y\n99,6, z"},
            {
                "feed": "avatar",
                "content": "header\n1,6,a",
                "received_at": datetime(2022, 1, 1),
            },
        ],
    )
    expected_state = [(1, 8, None), (2, 5, "old"), (99, 6, " z")]
    for actions in (["updated", "kept", "inserted"], ["updated", "kept", "updated"]):
        synced = imports.sync_avatars(school, school.feed_files, out)
        assert collect_sorted(synced) == [
            (*row, action) for row, action in zip(expected_state, actions)
        ]
    assert (
        collect_sorted(StoredTable(spark, f"{out}/avatars").read().drop("delivery"))
        == expected_state
    )
    assert collect_sorted(
        StoredTable(spark, f"{out}/quarantine").read(), "raw_line"
    ) == [("1,9,x,y",)]


def make_application_file(student_ids, card_numbers):
    students = (
        xml_element("Student", FutureID=student_id) for student_id in student_ids
    )
    nodes = (
        xml_element("CustomNode", FieldName="medicareNumber ", FieldData=number)
        for number in card_numbers
    )
    content = xml_element(
        "Application",
        xml_element("Students", *students),
        xml_element("CustomNodes", *nodes),
    )
    return {"feed": "application", "content": content}


def test_imports_health_cards_only_from_unambiguous_applications(spark, school_of, out):
    files = [
        make_application_file(["1"], []),
        make_application_file(["2"], [" 0&amp;" + "1" * 30]),
        make_application_file(["3"], [""]),
        make_application_file([], ["4"]),
        make_application_file(["4", "5"], ["4"]),
        make_application_file(["4x"], ["4"]),
        make_application_file(["4"], ["4", "4"]),
    ]
    school = school_of(
        community=[{"id": student_id, "medicare_no": "000"} for student_id in (1, 4)],
        feed_files=files,
    )
    assert collect_sorted(
        imports.import_health_cards(school, school.feed_files, out)
    ) == [
        (1, None, 1, "updated"),
        (2, " 0&" + "1" * 17, 2, "inserted"),
        (3, "", 3, "inserted"),
        (4, "000", None, "kept"),
    ]
    errors = collect_sorted(
        StoredTable(spark, f"{out}/quarantine").read(), "file_id", "problem"
    )
    assert errors == [
        (4, "no_student"),
        (5, "several_students"),
        (6, "bad_student_id"),
        (7, "repeated_field"),
    ]


@pytest.mark.parametrize("batches", [[[1, 2], [1]], [[2], [1]]])
def test_older_file_does_not_overwrite_newer_value(batches, spark, school_of, out):
    uploads = [
        {"feed": "avatar", "content": f"header\n1,{avatar_file_id},"}
        for avatar_file_id in (6, 7)
    ]
    applications = [make_application_file(["1"], [number]) for number in ("6", "7")]
    for files, load, column in [
        (uploads, imports.sync_avatars, "avatar_file_id"),
        (applications, imports.import_health_cards, "medicare_no"),
    ]:
        school = school_of(feed_files=files)
        for batch in batches:
            state = load(
                school,
                school.feed_files.where(F.col("file_id").isin(batch)),
                f"{out}/{column}",
            )
        assert int(state.first()[column]) == 7


def test_photo_extract_overwrites_previous_output(spark, school_of, frame, out):
    image = bytes(range(256))
    school = school_of(
        community=[
            {"id": 1, "thumbnail": image},
            {"id": 2, "thumbnail": b""},
            {"id": 3},
        ]
    )
    requests = frame("user_id bigint", [(1,), (1,), (2,), (3,), (4,)])
    assert collect_sorted(photos.extract_profile_images(school, requests, out)) == [
        (1, 1, "1.png", image, 256),
        (2, 1, "2.png", b"", 0),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    ]
    photos.extract_profile_images(school, requests.where("user_id = 1"), out)
    assert collect_sorted(spark.read.parquet(f"{out}/photos")) == [(1, "1.png", image)]
