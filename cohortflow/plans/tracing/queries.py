"""Entry points that run the tracing jobs on a data directory. Jobs that write output use a new work folder."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import timestamp_ntz_literal
from cohortflow.operators.changes import count_actions
from cohortflow.operators.columns import union_with_label
from cohortflow.plans.tracing import (
    buses,
    case_files,
    case_queue,
    cases,
    notifications,
    outbreaks,
    registers,
)
from cohortflow.plans.tracing.run import run_contact_tracing
from cohortflow.plans.tracing.trace import Trace
from cohortflow.sources.school import (
    EXTRACT_TIME,
    SECOND_RUN_FROM,
    School,
    register_view,
)
from cohortflow.workspace import materialize, new_work_folder

logger = logging.getLogger(__name__)


def bus_boardings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bus files into a typed boardings table and a quarantine table, and return the rows of both."""
    accepted, rejected = buses.load_boardings(
        School(spark, data_dir).feed_files, new_work_folder(spark, "buses")
    )
    lines = union_with_label("accepted", {True: accepted, False: rejected})
    return lines.select(
        "file_id", "campus", "accepted", *buses.BOARDING_FIELDS, "raw_line"
    )


def case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracing request's contact dates or its validation error."""
    return cases.build_case_dates(
        cases.validate_cases(School(spark, data_dir).positive_cases)
    )


def case_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated sessions that each infectious student, teacher or year level attended."""
    return Trace(School(spark, data_dir)).own_sessions.drop(
        "file_year", "file_semester", "day_number"
    )


def exposed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's sessions, including other classes in the same room, with manual overrides applied."""
    return Trace(School(spark, data_dir)).exposed_sessions


def classroom_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who were on site in each exposed session."""
    return Trace(School(spark, data_dir)).classroom_contacts


def bus_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact dates for which a case's campus has no bus data."""
    return Trace(School(spark, data_dir)).bus_feed_gaps


def bus_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who rode the same bus trip as an infectious student."""
    return Trace(School(spark, data_dir)).bus_contacts


def contact_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts to notify. Rejected and withheld cases are explained in the view `tracing_outcomes`."""
    trace = Trace(School(spark, data_dir))
    register_view(trace.outcomes, "tracing_outcomes")
    return trace.contacts


def contact_tracing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traced contacts with the room, teacher, times and subject of each class session."""
    return Trace(School(spark, data_dir)).contact_details


def tracing_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every session and student that tracing added or removed, and log the count per action."""
    changes = materialize(Trace(School(spark, data_dir)).changes)
    logger.info("tracing changes: %s", count_actions(changes))
    return changes


def contact_mail_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one notification per case and guardian email as CSV, and return the export."""
    school = School(spark, data_dir)
    messages = notifications.mail_merge(school, Trace(school).students)
    return notifications.export_mail_merge(
        messages, new_work_folder(spark, "mail_merge")
    )


def contact_roster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each case's contacts for staff as CSV, and return the export."""
    school = School(spark, data_dir)
    roster = notifications.roster(school, Trace(school).students)
    return notifications.export_roster(roster, new_work_folder(spark, "roster"))


def unreachable_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposed students whose families the mail merge won't reach, so that staff can phone them."""
    school = School(spark, data_dir)
    return notifications.find_unreachable_contacts(school, Trace(school).students)


def positive_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert positive tests in two batches, split at `SECOND_RUN_FROM`, and return the resulting register."""
    requests = School(spark, data_dir).positive_cases
    output_dir = new_work_folder(spark, "tracing")
    in_first_batch = F.col("reported_at") < timestamp_ntz_literal(SECOND_RUN_FROM)
    for batch in (requests.where(in_first_batch), requests.where(~in_first_batch)):
        result = registers.register_tests(batch, output_dir)
        logger.info(
            "positive register: %d inserted, %d updated",
            result.inserted,
            result.updated,
        )
    return registers.positive_register(spark, output_dir).read()


def exposure_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log exposures for cases reported before `SECOND_RUN_FROM`, then for all cases, and return the exposure log."""
    trace = Trace(School(spark, data_dir)).settle()
    output_dir = new_work_folder(spark, "tracing")
    first_batch = trace.exposures(reported_before=SECOND_RUN_FROM)
    for run, exposures in enumerate((first_batch, trace.exposures()), start=1):
        _, inserted_count = registers.log_exposures(exposures, output_dir, run)
        logger.info("exposure log: run %d added %d rows", run, inserted_count)
    return registers.exposure_log(spark, output_dir).read()


def contact_tracing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end tracing job and report each case's outcome."""
    return run_contact_tracing(
        Trace(School(spark, data_dir)), new_work_folder(spark, "tracing")
    )


def tracing_case_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Process the queue five weeks before, two weeks before and at `as_of`, and return each case's final state."""
    school = School(spark, data_dir)
    output_dir = new_work_folder(spark, "tracing")
    for weeks in (5, 2):
        case_queue.process_case_queue(
            school, output_dir, as_of - timedelta(weeks=weeks)
        )
    return case_queue.process_case_queue(school, output_dir, as_of)


def case_notification_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mail-merge file and a roster for each traced case, and return the files."""
    output_dir = new_work_folder(spark, "tracing")
    manifest = case_files.publish_case_files(Trace(School(spark, data_dir)), output_dir)
    return case_files.read_case_files(manifest, output_dir)


def secondary_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secondary attack rates among each case's classroom and bus contacts."""
    return outbreaks.compute_secondary_attack_rates(Trace(School(spark, data_dir)))


def transmission_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student case's transmission generation and nearest index case."""
    return outbreaks.compute_transmission_generations(Trace(School(spark, data_dir)))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student cases into outbreaks connected by classroom and bus contacts."""
    return outbreaks.find_outbreak_clusters(Trace(School(spark, data_dir)))


def approx_contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other students share a room with each student in a week."""
    return outbreaks.approx_contact_reach(School(spark, data_dir))
