from datetime import timedelta
from pathlib import Path

import pytest

from cohortflow import cli
from cohortflow.catalog import QUERIES
from cohortflow.plans.academic import queries as academic_queries
from cohortflow.plans.reliefs.access import access_log_table
from cohortflow.plans.reliefs.load import reliefs_table
from cohortflow.session import STRICT_CO_PARTITIONING
from cohortflow.streaming.attendance import lessons_table
from cohortflow.streaming.rolls import alerts_table
from tests.builders import NOW, TODAY, term_grades
from tests.comparison import collect_sorted


@pytest.fixture
def run(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main([*args, "--data", f"{data_root}/sf0.001"])
        return capsys.readouterr().out

    return run_command


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_query_result_is_saved_as_csv(run, spark, out):
    assert f"saved in {out}" in run(
        "query",
        "session_presence",
        "--as-of",
        "2022-03-01T12:00",
        "--out",
        out,
        "--csv",
    )
    assert (
        spark.read.csv(f"{out}/session_presence", header=True)
        .where("present > 0")
        .count()
        > 0
    )


@pytest.mark.parametrize(
    "command",
    [
        "job work-case-queue --boardings somewhere",
        "job trace-contacts --files somewhere",
        "job take-in-feeds --files somewhere",
        "job load-reliefs --until 2022-09-07",
        "job audit-sources --overseas",
        "stream whereabouts --no-buses",
        "stream roll-escalations",
        "stream feed-intake --files somewhere --feed bus",
        "stream bus-trips --files somewhere",
        "job refresh-results --bucketed somewhere",
    ],
)
def test_unsupported_or_missing_options_are_rejected(run, command, out):
    with pytest.raises(SystemExit):
        run(*command.split(), "--out", out)


def test_sql_statement_can_call_table_functions(run):
    statement = "SELECT max(dayname(lesson_date)) FROM lessons(:as_of) JOIN subject_classes USING (class_code)"
    assert "Wed" in run("sql", statement, "--as-of", "2022-09-07")


def test_flag_trends_reads_bucketed_tables_dropped_from_catalog(
    run, spark, data_root, settings, tmp_path, out
):
    settings({STRICT_CO_PARTITIONING: "true"})
    bucketed_path = str(tmp_path / "by student")
    with pytest.raises(FileNotFoundError):
        run("job", "flag-trends", "--bucketed", bucketed_path, "--out", out)
    assert "2022" in run(
        "job", "bucket-marks", "--buckets", "3", "--out", bucketed_path
    )
    with pytest.raises(FileExistsError):
        run("job", "bucket-marks", "--out", bucketed_path)
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")

    run(
        "job",
        "flag-trends",
        "--bucketed",
        bucketed_path,
        "--as-of",
        NOW.isoformat(),
        "--out",
        out,
    )
    expected = collect_sorted(
        academic_queries.academic_trend_flags(spark, f"{data_root}/sf0.001")
    )
    assert (
        expected
        and collect_sorted(spark.read.parquet(f"{out}/trend_flags")) == expected
    )


def test_job_loads_files_matching_glob(run, tmp_path, out):
    (tmp_path / "uploads.csv").write_text("header\n424242,7,abc\n")
    stdout = run(
        "job",
        "sync-avatars",
        "--files",
        str(tmp_path / "*.csv"),
        "--out",
        out,
        "--show",
        "1000",
    )
    assert any("424242" in line and "inserted" in line for line in stdout.splitlines())


@pytest.mark.parametrize(
    "job", ["load-boardings", "load-reliefs --as-of 2022-09-07", "import-health-cards"]
)
def test_job_commits_output_tables(job, run, out):
    run("job", *job.split(), "--out", out)
    assert list(Path(out).glob("**/_commits/*.json"))


def test_photos_are_published(run, spark, out):
    run("job", "extract-photos", "--as-of", "2022-09-07", "--out", out)
    assert spark.read.parquet(f"{out}/photos").count() > 0


def test_stream_processes_available_data(run, spark, out):
    run("stream", "marked-lessons", "--out", out)
    assert lessons_table(spark, out).read().count() > 0


@pytest.fixture
def use_tables(school_of, monkeypatch):
    """Return a function that patches CLI commands to read the given test tables."""

    def patch_tables(**tables):
        for module in (cli, academic_queries):
            monkeypatch.setattr(module, "School", lambda *_: school_of(**tables))

    return patch_tables


def test_query_filters_by_student_and_target_term(run, use_tables, spark, out):
    use_tables(**term_grades(dict.fromkeys((1, 2), "A B C A B C A B")))
    run(
        "query",
        "academic_trend_flags",
        "--student",
        "2",
        "--target",
        "2022-1",
        "--out",
        out,
    )
    flags_df = spark.read.parquet(f"{out}/academic_trend_flags")
    assert collect_sorted(flags_df.groupBy("student_id").max("date_rank")) == [(2, 25)]


def test_relief_jobs_process_only_requested_dates(run, spark, out):
    run(
        "job",
        "load-reliefs",
        "--as-of",
        "2022-09-07",
        "--day",
        "2022-09-01",
        "--until",
        "2022-09-06",
        "--out",
        out,
    )
    run("job", "update-course-access", "--day", "2022-09-07", "--out", out)
    day_offsets = {
        (TODAY - day).days
        for (day,) in collect_sorted(reliefs_table(spark, out).read(), "relief_date")
    }
    assert len(day_offsets) > 1 and day_offsets <= set(range(7))
    assert set(collect_sorted(access_log_table(spark, out).read(), "change_date")) == {
        (TODAY,)
    }


def test_missing_roll_alerts_respect_since_option(run, spark, out):
    run(
        "stream",
        "missing-rolls",
        "--since",
        "2022-09-01",
        "--as-of",
        "2022-09-07",
        "--out",
        out,
    )
    assert {
        day.month
        for (day,) in collect_sorted(alerts_table(spark, out).read(), "lesson_date")
    } == {9}


@pytest.fixture
def bus_folder(use_tables, tmp_path):
    """Set up two cases in a class with a student who tested positive five days ago and whose parent lives overseas."""
    case = {"student_id": 1, "contact_date": TODAY}
    reported_at = NOW - timedelta(days=5)
    overseas_address = {"country_code": "NZ", "valid_flag": True}
    use_tables(
        community=[
            {
                "id": 20,
                "preferred": "Far",
                "email": "far@x.example",
                "address": overseas_address,
            }
        ],
        student_contacts=[{"student_id": 2, "linked_id": 20}],
        student_years=[{"student_id": 2}],
        student_classes=[{"student_id": 1}, {"student_id": 2}],
        timetable=[{}],
        positive_cases=[
            case,
            case,
            {
                "student_id": 2,
                "reported_at": reported_at,
                "test_date": reported_at.date(),
            },
        ],
    )
    (tmp_path / "week.csv").write_text(f"header\n1,,AM,,{NOW},\n7,,AM,,{NOW},")
    return ["--files", str(tmp_path / "*.csv"), "--campus", "North"]


def test_trace_contacts_applies_cli_options_to_selected_case(
    run, bus_folder, spark, out
):
    options = [
        "--cases",
        "2",
        "--isolation-days",
        "4",
        "--overseas",
        "--folder-per-case",
    ]
    run("job", "trace-contacts", *options, *bus_folder, "--out", out)
    assert collect_sorted(
        spark.read.csv(f"{out}/roster", header=True), "case_id", "student_id"
    ) == [(2, "2"), (2, "7")]
    assert (
        spark.read.csv(f"{out}/mail_merge/case_id=2", header=True).first().contact_email
        == "far@x.example"
    )


@pytest.mark.parametrize(
    ("load", "source"),
    [("load-boardings", "--boardings"), ("take-in-feeds --feed bus", "--store")],
)
def test_case_files_use_previously_loaded_boardings(run, bus_folder, out, load, source):
    run("job", *load.split(), *bus_folder, "--out", out)
    run("job", "publish-case-files", "--cases", "1", source, out, "--out", out)
    roster_path = Path(
        out, "case_files", "New Classroom Contacts for case 1 - 07.09.2022.csv"
    )
    assert (
        roster_path.read_bytes()
        == b"StudentId,Preferred,Surname,YearLevel,House,TutorGroup\r\n7,,,,,\r\n"
    )


def test_case_queue_runs_without_bus_data(run, bus_folder, out):
    stdout = run("job", "work-case-queue", "--cases", "1", "--no-buses", "--out", out)
    assert (stdout.count("traced"), stdout.count("waiting")) == (1, 2)
