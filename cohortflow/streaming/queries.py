"""Streaming jobs that process all available data in a directory of tables. Each returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.plans.academic.grades import TERM_KEY
from cohortflow.plans.records.intake import FeedStore
from cohortflow.plans.reliefs.load import email_log
from cohortflow.plans.tracing.registers import exposure_log
from cohortflow.sources.school import EXTRACT_TIME, FIRST_ROLL_DATE, School
from cohortflow.streaming import attendance, feeds, grades, records, rolls, tracing
from cohortflow.workspace import new_work_folder


def stream_student_whereabouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's daily on-site status from the stream of absences, sign-ins and sign-outs."""
    events = School(spark, data_dir).stream("absence_events")
    output_dir = new_work_folder(spark, "whereabouts")
    attendance.track_whereabouts(events, output_dir).awaitTermination()
    return attendance.whereabouts_table(spark, output_dir).read()


def stream_roll_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent marked periods into lessons. Rolls may arrive out of order."""
    entries = School(spark, data_dir).stream("school_diary")
    output_dir = new_work_folder(spark, "lessons")
    attendance.track_marked_lessons(entries, output_dir).awaitTermination()
    return attendance.lessons_table(spark, output_dir).read()


def stream_missing_rolls(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find periods not marked within 15 minutes of their lesson's end, using the stream of diary entries."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "alerts")
    entries = school.stream("school_diary")
    rolls.track_missing_rolls(
        school, entries, output_dir, FIRST_ROLL_DATE, as_of
    ).awaitTermination()
    return rolls.alerts_table(spark, output_dir).read()


def stream_roll_reminders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute the reminder recipient and status for each overdue roll from the stream of diary entries."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "reminders")
    entries = school.stream("school_diary")
    rolls.send_roll_reminders(
        school, entries, output_dir, FIRST_ROLL_DATE, as_of
    ).awaitTermination()
    return rolls.reminders_table(spark, output_dir).read()


def stream_roll_escalations(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find overdue rolls not followed up or marked within an hour, using the streams of alerts and diary entries."""
    school = School(spark, data_dir)
    alerts_dir = new_work_folder(spark, "alerts")
    entries = school.stream("school_diary")
    output_dir = new_work_folder(spark, "escalations")
    rolls.track_missing_rolls(
        school, entries, alerts_dir, FIRST_ROLL_DATE, as_of
    ).awaitTermination()
    rolls.escalate_unanswered_rolls(
        alerts_dir, entries, output_dir, as_of
    ).awaitTermination()
    return rolls.read_escalations(spark, output_dir)


def stream_bus_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of bus files into per-trip totals without double-counting overlapping downloads."""
    files = School(spark, data_dir).stream("feed_files")
    output_dir = new_work_folder(spark, "trips")
    feeds.track_bus_trips(files, output_dir).awaitTermination()
    return feeds.trips_table(spark, output_dir).read()


def stream_feed_intake(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Ingest bus and relief files into a feed store as they arrive, and return its index of days."""
    files = School(spark, data_dir).stream("feed_files")
    store_dir = new_work_folder(spark, "feeds")
    feeds.ingest_feed_files(
        files.where(F.col("received_at") <= timestamp_ntz_literal(as_of)), store_dir
    ).awaitTermination()
    return FeedStore(spark, store_dir).index().drop("loaded_in_run")


def stream_relief_notices(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Queue each relief teacher email once from the stream of organiser files."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "reliefs")
    feeds.queue_relief_notices(
        school, school.stream("feed_files"), output_dir, lambda: as_of
    ).awaitTermination()
    return email_log(spark, output_dir).read().drop("added_in_run")


def stream_exposure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated exposure log from the stream of reported cases."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "tracing")
    tracing.trace_reported_cases(
        school, school.stream("positive_cases"), output_dir
    ).awaitTermination()
    return exposure_log(spark, output_dir).read().drop("added_in_run")


def stream_term_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute students' term averages from the stream of results."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "averages")
    grades.track_term_averages(
        school, school.stream("student_results"), output_dir
    ).awaitTermination()
    return (
        grades.averages_table(spark, output_dir)
        .read()
        .select(*TERM_KEY, "result_count", "average_result")
    )


def stream_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of avatars and health-card numbers from the stream of uploads and applications."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "records")
    records.track_record_history(
        school, school.stream("feed_files"), output_dir
    ).awaitTermination()
    return records.record_history(spark, output_dir)
