"""The command line: show or save a query, run SQL, or run a job or stream that maintains tables in a folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.catalog import QUERIES
from cohortflow.functions.dates import get_semester
from cohortflow.plans.academic.results import refresh_results_store
from cohortflow.plans.academic.trends import TrendSettings, academic_trend_flags
from cohortflow.plans.attendance.rolls import DEFAULT_DELAY_MINUTES
from cohortflow.plans.lms.package import publish_upload_package
from cohortflow.plans.records import imports, integrity, photos
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs.access import update_course_access
from cohortflow.plans.reliefs.load import load_reliefs
from cohortflow.plans.reliefs.organiser import RELIEF_FEED
from cohortflow.plans.tracing.buses import BUS_FEED, boardings_table, load_boardings
from cohortflow.plans.tracing.case_files import publish_case_files
from cohortflow.plans.tracing.case_queue import process_case_queue
from cohortflow.plans.tracing.run import run_contact_tracing
from cohortflow.plans.tracing.trace import Trace, TracingSettings
from cohortflow.session import build_session
from cohortflow.sources.exports import Export
from cohortflow.sources.feeds import list_feed_folder, read_feed_folder
from cohortflow.sources.layout import open_bucketed, publish_bucketed
from cohortflow.sources.schemas import TABLE_SCHEMAS
from cohortflow.sources.school import School
from cohortflow.streaming import attendance, feeds, grades, records, rolls, tracing
from cohortflow.streaming.clock import Clock, local_time
from cohortflow.table_functions import register_table_functions

_QUERY_OPTIONS = ["as_of", "student", "target", "year", "semester"]
_COMMON_OPTIONS = "command name data master show out every"
_TRACING_OPTIONS = "files campus store cases isolation_days no_buses overseas"

# Options each job and stream accepts in addition to the common ones. Others are rejected, not silently ignored.
_OPTIONS_BY_COMMAND = {
    "trace-contacts": f"{_TRACING_OPTIONS} boardings run folder_per_case",
    "work-case-queue": f"{_TRACING_OPTIONS} as_of",
    "publish-case-files": f"{_TRACING_OPTIONS} boardings",
    "take-in-feeds": "files campus feed as_of",
    "load-boardings": "files campus",
    "load-reliefs": "files campus store day until run as_of",
    "update-course-access": "files campus store day until as_of",
    "publish-lms-package": "year semester as_of",
    "sync-avatars": "files campus buckets",
    "import-health-cards": "files campus buckets",
    "extract-photos": "as_of",
    "refresh-results": "run year",
    "bucket-marks": "buckets",
    "flag-trends": "bucketed as_of",
    "feed-intake": "files campus feed",
    "missing-rolls": "since delay as_of zone",
    "roll-reminders": "since delay as_of zone",
    "roll-escalations": "alerts as_of zone",
    "record-history": "buckets",
    "relief-notices": "as_of",
    "exposures": "isolation_days no_buses",
}


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now()


def _resolve_clock(args: argparse.Namespace) -> Clock:
    return args.as_of or local_time(args.zone or f"{datetime.now().astimezone():%z}")


def _files(school: School, args: argparse.Namespace, feed: str) -> DataFrame:
    reader = read_feed_folder if feed == imports.APPLICATION_FEED else list_feed_folder
    return (
        reader(school.spark, args.files, feed, args.campus)
        if args.files
        else school.feed_files
    )


def _resolve_feed_source(
    school: School, args: argparse.Namespace, feed: str
) -> DataFrame | FeedStore:
    return (
        FeedStore(school.spark, args.store)
        if args.store
        else _files(school, args, feed)
    )


def _resolve_date_range(args: argparse.Namespace) -> tuple[date, date]:
    start_date = args.day or _resolve_as_of(args).date()
    return start_date, args.until or start_date


def _resolve_semester(args: argparse.Namespace) -> tuple[int, int]:
    year, semester = get_semester(_resolve_as_of(args))
    return args.year or year, args.semester or semester


def _build_tracing_settings(args: argparse.Namespace) -> TracingSettings:
    return TracingSettings(args.isolation_days, not args.no_buses)


def _build_trace(school: School, args: argparse.Namespace) -> Trace:
    cases_df = (
        school.positive_cases.where(F.col("case_id").isin(args.cases))
        if args.cases
        else None
    )
    loaded_boardings = args.boardings and boardings_table(school.spark, args.boardings)
    source = loaded_boardings or _resolve_feed_source(school, args, BUS_FEED)
    return Trace(
        school,
        _build_tracing_settings(args),
        cases_df,
        source.boardings if args.store else source,
    )


def _ingest_feeds(school: School, args: argparse.Namespace) -> DataFrame:
    store = FeedStore(school.spark, args.out)
    store.take_in(
        _files(school, args, args.feed), args.as_of, _resolve_feed_names(args)
    )
    return store.index()


def _start_feed_ingestion(school: School, args: argparse.Namespace) -> StreamingQuery:
    files_df = args.files and list_feed_folder(
        school.spark, args.files, args.feed, args.campus, streaming=True
    )
    return feeds.ingest_feed_files(
        files_df or school.stream("feed_files"),
        args.out,
        _resolve_feed_names(args),
        args.every,
    )


def _resolve_feed_names(args: argparse.Namespace) -> list[str]:
    return [args.feed] if args.feed else [BUS_FEED, RELIEF_FEED]


def _bucket_marks(school: School, args: argparse.Namespace) -> DataFrame:
    publish_bucketed(school, args.out, args.buckets)
    return (
        open_bucketed(school, args.out)
        .student_results.groupBy("file_year")
        .agg(F.count("*").alias("marks"))
    )


def _flag_trends(school: School, args: argparse.Namespace) -> DataFrame:
    source = open_bucketed(school, args.bucketed) if args.bucketed else school
    flags_df = academic_trend_flags(source, TrendSettings(_resolve_as_of(args)))
    return Export(school.spark, args.out, "trend_flags").publish_parquet(flags_df)


def _load_reliefs(school: School, args: argparse.Namespace) -> DataFrame:
    source = _resolve_feed_source(school, args, RELIEF_FEED)
    date_range = _resolve_date_range(args) if args.day else None
    return load_reliefs(
        school,
        source,
        args.out,
        _resolve_as_of(args).date(),
        args.run,
        dates=date_range,
    )


JOBS: dict[str, Callable[[School, argparse.Namespace], DataFrame]] = {
    "trace-contacts": lambda school, args: run_contact_tracing(
        _build_trace(school, args),
        args.out,
        args.run,
        args.overseas,
        args.folder_per_case,
    ),
    "work-case-queue": lambda school, args: process_case_queue(
        school,
        args.out,
        _resolve_as_of(args),
        args.cases,
        _build_tracing_settings(args),
        args.overseas,
        _resolve_feed_source(school, args, BUS_FEED),
    ),
    "publish-case-files": lambda school, args: publish_case_files(
        _build_trace(school, args), args.out, args.overseas
    ),
    "take-in-feeds": _ingest_feeds,
    "load-boardings": lambda school, args: load_boardings(
        _files(school, args, BUS_FEED), args.out
    )[0],
    "load-reliefs": _load_reliefs,
    "update-course-access": lambda school, args: update_course_access(
        school,
        _resolve_feed_source(school, args, RELIEF_FEED),
        args.out,
        *_resolve_date_range(args),
    ),
    "publish-lms-package": lambda school, args: publish_upload_package(
        school, args.out, *_resolve_semester(args), _resolve_as_of(args)
    ),
    "sync-avatars": lambda school, args: imports.sync_avatars(
        school, _files(school, args, imports.AVATAR_FEED), args.out, args.buckets
    ),
    "import-health-cards": lambda school, args: imports.import_health_cards(
        school, _files(school, args, imports.APPLICATION_FEED), args.out, args.buckets
    ),
    "extract-photos": lambda school, args: photos.extract_profile_images(
        school, photos.current_users(school, _resolve_as_of(args).year), args.out
    ),
    "refresh-results": lambda school, args: refresh_results_store(
        school, args.out, args.run, args.year
    ).read(),
    "bucket-marks": _bucket_marks,
    "flag-trends": _flag_trends,
    "audit-sources": lambda school, args: integrity.audit_sources(school, args.out),
}

STREAMS: dict[str, Callable[[School, argparse.Namespace], StreamingQuery]] = {
    "whereabouts": lambda school, args: attendance.track_whereabouts(
        school.stream("absence_events"), args.out, args.every
    ),
    "marked-lessons": lambda school, args: attendance.track_marked_lessons(
        school.stream("school_diary"), args.out, args.every
    ),
    "missing-rolls": lambda school, args: rolls.track_missing_rolls(
        school,
        school.stream("school_diary"),
        args.out,
        args.since,
        _resolve_clock(args),
        args.delay,
        args.every,
    ),
    "roll-reminders": lambda school, args: rolls.send_roll_reminders(
        school,
        school.stream("school_diary"),
        args.out,
        args.since,
        _resolve_clock(args),
        args.delay,
        args.every,
    ),
    "roll-escalations": lambda school, args: rolls.escalate_unanswered_rolls(
        args.alerts,
        school.stream("school_diary"),
        args.out,
        _resolve_clock(args),
        interval=args.every,
    ),
    "record-history": lambda school, args: records.track_record_history(
        school, school.stream("feed_files"), args.out, args.buckets, args.every
    ),
    "feed-intake": _start_feed_ingestion,
    "bus-trips": lambda school, args: feeds.track_bus_trips(
        school.stream("feed_files"), args.out, args.every
    ),
    "relief-notices": lambda school, args: feeds.queue_relief_notices(
        school,
        school.stream("feed_files"),
        args.out,
        partial(_resolve_as_of, args),
        args.every,
    ),
    "exposures": lambda school, args: tracing.trace_reported_cases(
        school,
        school.stream("positive_cases"),
        args.out,
        _build_tracing_settings(args),
        args.every,
        deliveries=school.stream("feed_files"),
    ),
    "term-averages": lambda school, args: grades.track_term_averages(
        school, school.stream("student_results"), args.out, args.every
    ),
}


def _parse_year_and_term(text: str) -> tuple[int, int]:
    year, term = text.split("-")
    return int(year), int(term)


def _parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--data", required=True, help="folder with the source tables"
    )
    session_options.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    session_options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the present; jobs and streams default to now",
    )
    session_options.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    semester_options = argparse.ArgumentParser(add_help=False)
    semester_options.add_argument(
        "--year", type=int, help="only this year's enrolments or results"
    )
    semester_options.add_argument(
        "--semester", type=int, choices=(1, 2), help="only this semester's enrolments"
    )

    tracing_options = argparse.ArgumentParser(add_help=False)
    tracing_options.add_argument(
        "--isolation-days",
        type=int,
        default=TracingSettings.isolation_days,
        metavar="DAYS",
    )
    tracing_options.add_argument(
        "--no-buses", action="store_true", help="trace classrooms only"
    )

    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query = subparsers.add_parser(
        "query",
        parents=[session_options, semester_options],
        help="show or save a query's result",
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--out", help="folder in which to publish the result under the query's name"
    )
    query.add_argument("--csv", action="store_true", help="save CSV instead of Parquet")
    query.add_argument(
        "--student",
        type=int,
        metavar="ID",
        help="the student to report on, or to leave out of a fit",
    )
    query.add_argument(
        "--target",
        type=_parse_year_and_term,
        metavar="YEAR-TERM",
        help="the term to test",
    )

    sql = subparsers.add_parser(
        "sql",
        parents=[session_options],
        help="run a statement over the tables and table functions",
    )
    sql.add_argument("statement")

    job = subparsers.add_parser(
        "job",
        parents=[session_options, semester_options, tracing_options],
        help="bring an output folder up to date",
    )
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--out",
        required=True,
        help="folder with the job's tables; the same one on every run",
    )
    job.add_argument(
        "--run", type=int, default=1, help="number to stamp this run's rows with"
    )
    source_group = job.add_mutually_exclusive_group()
    source_group.add_argument(
        "--files",
        help="folder of delivered files to read instead of the feed_files table",
    )
    source_group.add_argument(
        "--store",
        metavar="FOLDER",
        help="read the days needed from the output of take-in-feeds",
    )
    source_group.add_argument(
        "--boardings",
        metavar="FOLDER",
        help="trace a batch by the output of load-boardings",
    )
    job.add_argument(
        "--bucketed",
        metavar="FOLDER",
        help="read the marks from the output of bucket-marks",
    )
    job.add_argument(
        "--day", type=date.fromisoformat, help="load only this day's reliefs"
    )
    job.add_argument(
        "--until", type=date.fromisoformat, help="and those of the days up to this one"
    )
    job.add_argument(
        "--cases", type=int, nargs="+", metavar="ID", help="trace only these cases"
    )
    job.add_argument(
        "--overseas", action="store_true", help="write to parents who live abroad too"
    )
    job.add_argument(
        "--folder-per-case",
        action="store_true",
        help="split the exports of trace-contacts by case",
    )

    stream = subparsers.add_parser(
        "stream",
        parents=[session_options, tracing_options],
        help="keep an output folder current",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--out", required=True, help="folder with the stream's tables and its position"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as "1 minute"; else stop when done',
    )
    stream.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date(1900, 1, 1),
        help="first date to chase rolls",
    )
    stream.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_DELAY_MINUTES,
        help="minutes allowed for marking a roll",
    )
    stream.add_argument(
        "--zone",
        help="the school's time zone; by default this machine's present offset",
    )
    stream.add_argument(
        "--alerts",
        metavar="FOLDER",
        help="the output of missing-rolls, for roll-escalations",
    )
    stream.add_argument(
        "--files",
        help="folder of delivered files to watch instead of the feed_files table",
    )
    for subparser in (job, stream):
        subparser.add_argument(
            "--feed", choices=(BUS_FEED, RELIEF_FEED), help="take in only this feed"
        )
        subparser.add_argument(
            "--campus", default="", help="the campus that delivered those files"
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=imports.BUCKETS,
            help="buckets of the per-person tables",
        )
    return parser


def _validate_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    """Reject options a job or stream would ignore, or that would store feed files where no case can match them."""
    command_options = _OPTIONS_BY_COMMAND.get(args.name, "").split()
    defaults = vars(
        parser.parse_args([args.command, args.name, "--data", "", "--out", ""])
    )
    for name, value in vars(args).items():
        if value != defaults[name] and name not in (
            *command_options,
            *_COMMON_OPTIONS.split(),
        ):
            parser.error(f"{args.name} doesn't depend on --{name.replace('_', '-')}")
    if "alerts" in command_options and not args.alerts:
        parser.error(f"{args.name} needs --alerts")
    if "files" in command_options and args.files:
        if "feed" in command_options and not args.feed:
            parser.error("--files needs --feed")
        if not args.campus and (
            "cases" in command_options
            or args.name == "load-boardings"
            or args.feed == BUS_FEED
        ):
            parser.error("bus files need --campus")
    for option, required_option in (("campus", "files"), ("until", "day")):
        if (
            option in command_options
            and getattr(args, option)
            and not getattr(args, required_option)
        ):
            parser.error(f"--{option} needs --{required_option}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name, None)) is not None
    }
    if args.command == "query":
        for name in (
            options.keys() - inspect.signature(QUERIES[args.name]).parameters.keys()
        ):
            parser.error(f"{args.name} doesn't depend on --{name.replace('_', '-')}")
    elif args.command != "sql":
        _validate_options(parser, args)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    spark = build_session(args.master)

    if args.command == "stream":
        STREAMS[args.name](School(spark, args.data), args).awaitTermination()
        return
    if args.command == "job":
        result_df = JOBS[args.name](School(spark, args.data), args)
    elif args.command == "sql":
        school = School(spark, args.data)
        register_table_functions(school)
        school.register_tables(
            *(name for name in TABLE_SCHEMAS if name in args.statement.lower())
        )
        result_df = spark.sql(args.statement, {"as_of": _resolve_as_of(args).date()})
    else:
        result_df = QUERIES[args.name](spark, args.data, **options)
        if args.out:
            export = Export(spark, args.out, args.name)
            result_df = (
                export.publish_csv(result_df)
                if args.csv
                else export.publish_parquet(result_df)
            )
            print("saved in", export.path)
    result_df.show(args.show)
