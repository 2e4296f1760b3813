from datetime import date

import pytest

from cohortflow.plans.reliefs import access, assignments, load, organiser
from cohortflow.sources.store import StoredTable
from tests.builders import TODAY, organiser_file
from tests.comparison import collect_sorted


def make_teacher(person_id, staff_code, active=True):
    details = {
        "preferred": "Sam",
        "surname": f"No{person_id}",
        "occup_email": f"t{person_id}@school.example",
    }
    return {
        "id": person_id,
        "staff_code": staff_code,
        "staff_active": active,
        **details,
    }


@pytest.fixture
def tables():
    return {
        "community": [
            make_teacher(900, "AB"),
            make_teacher(901, "cd "),
            make_teacher(902, "CD"),
            make_teacher(800, "EM", active=False),
        ],
        "timetable": [
            {"class_code": "9Français"},
            {"class_code": "8SCI"},
            {"class_code": "8SCI", "period_number": 3},
        ],
        "subject_classes": [{}],
    }


def test_codes_resolve_by_staff_code_before_emergency_email(school_of, tables):
    emergency_emails = {
        "em": "T800@School.example",
        "CD": "t902@school.example",
        "AB": "t800@school.example",
        "X": "x@y.example",
    }
    content = organiser_file(
        {"7/09/2022": [("1", "", "ab", "Cd"), ("1", "", "X", "EM"), ("1", "", "", "")]},
        emergency_emails,
    )
    school = school_of(**tables, feed_files=[{"feed": "relief", "content": content}])
    identities = assignments.relief_identities(
        school, organiser.parse_organiser_files(school.feed_files)
    )
    assert collect_sorted(identities.drop("file_id")) == [
        ("AB", 900, 800, 900, "staff", 2),
        ("CD", 901, 902, 901, "staff", 2),
        ("EM", None, 800, 800, "emergency", 1),
        ("X", None, None, None, "none", 0),
    ]


def test_load_reliefs_is_idempotent_and_applies_one_year_retention(
    spark, school_of, tables, tmp_path, out
):
    entries = [
        ("1", "9FRANCAIS", "AB", "CD"),
        ("2", "8sci", "??", "CD"),
        ("5", "8SCI", "AB", "CD"),
        ("1", "8SCI", "AB", "??"),
    ]
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "good.xml").write_text(
        organiser_file({"7/09/2022": entries}), encoding="utf-8"
    )
    # Deliberately truncated XML.
    (folder / "cut.xml").write_text("<Export><Dates>", encoding="utf-8")
    school = school_of(**tables)

    for run in (1, 2):
        stored = load.load_reliefs(school, str(folder), out, date(2023, 9, 6), run)
    assert collect_sorted(
        stored,
        "period_number",
        "class_code",
        "absent_teacher_id",
        "relief_teacher_name",
        "course_id",
    ) == [
        (2, "8SCI", 900, "Sam No901", "8SCI_22_S2"),
        (2, "9Français", 900, "Sam No901", None),
        (3, "8SCI", None, "Sam No901", "8SCI_22_S2"),
    ]
    quarantined = StoredTable(spark, f"{out}/quarantine").read()
    assert collect_sorted(quarantined, "file_name", "problem", "content") == [
        ("cut.xml", "ill_formed", "<Export><Dates>")
    ]

    assert load.load_reliefs(
        school, str(folder), out, date(2023, 9, 7), run=3
    ).isEmpty()
    assert collect_sorted(
        load.email_log(spark, out).read(), "class_code", "added_in_run"
    ) == [("8SCI", 1), ("9Français", 1)]


def test_purges_only_reliefs_at_least_one_year_old(spark, school_of, out):
    entries = [
        ("relief", date(2021, 9, 7)),
        ("relief", date(2021, 9, 8)),
        ("roll", date(2020, 1, 1)),
    ]
    table = load.diary_table(spark, out)
    table.replace(
        school_of(
            school_diary=[{"kind": kind, "entry_date": day} for kind, day in entries]
        ).school_diary
    )
    for purged_count in (1, 0):
        assert collect_sorted(load.purge_diary_reliefs(table, TODAY)) == [
            ("North", "relief", purged_count, 1, date(2021, 9, 8)),
            ("North", "roll", 0, 1, date(2020, 1, 1)),
        ]
    assert collect_sorted(spark.read.parquet(out), "kind", "entry_date") == entries[1:]


def test_course_access_tracks_relief_dates_regardless_of_batch_boundaries(
    spark, school_of, tables, out
):
    def make_date(day):
        return date(2022, 9, day)

    tables["timetable"] += [{"day_number": weekday} for weekday in (4, 5)]
    period_1 = ("1", "8SCI", "", "CD")
    period_2 = ("2", "8SCI", "", "CD")
    content = organiser_file(
        {
            "7/09/2022": [period_1, period_2],
            "8/09/2022": [period_1],
            "9/09/2022": [period_1],
        }
    )
    school = school_of(
        **tables, feed_files=[{"feed": "relief", "content": content}] * 2
    )
    for dates in [(make_date(7),), (make_date(8), make_date(12)), (make_date(8),)]:
        changes = access.update_course_access(school, school.feed_files, out, *dates)
    assert collect_sorted(changes) == [
        (make_date(7), 901, "8SCI_22_S2", "grant", "t901@school.example", 2),
        (make_date(10), 901, "8SCI_22_S2", "revoke", "t901@school.example", 0),
    ]
    access.update_course_access(school, school.feed_files, out, date(2023, 9, 8))
    assert collect_sorted(spark.read.parquet(f"{out}/reliefs"), "relief_date") == [
        (make_date(9),)
    ]


def test_backfill_marks_next_day_stale_until_revoke_is_recorded(
    spark, school_of, tables, out
):
    late_files = [
        {
            "feed": "relief",
            "content": organiser_file({"7/09/2022": [("1", "8SCI", "", "CD")]}),
        }
    ]
    school = school_of(**tables, feed_files=late_files)
    tomorrow = date(2022, 9, 8)
    access.update_course_access(
        school, school.feed_files.limit(0), out, TODAY, tomorrow
    )
    access.update_course_access(school, school.feed_files, out, TODAY)
    assert access.get_stale_days(spark, out) == [tomorrow]
    changes = access.update_course_access(school, school.feed_files, out, tomorrow)
    assert collect_sorted(changes, "change_date", "action") == [
        (TODAY, "grant"),
        (tomorrow, "revoke"),
    ]
    assert access.get_stale_days(spark, out) == []


def test_relief_workload_counts_concurrent_classes_as_one_period(frame):
    entries = [(1, "A", 7), (1, "B", 7), (1, "B", None), (2, "A", 7), (2, "C", 8)]
    reliefs = frame(
        "relief_date date, period_number int, class_code string, absent_teacher_id bigint, relief_teacher_id bigint",
        [(TODAY, *entry, 900) for entry in entries],
    )
    assert collect_sorted(assignments.relief_workload(reliefs)) == [
        (900, date(2022, 9, 1), 1, 2, 3, 2, 1)
    ]
