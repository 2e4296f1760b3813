"""The contact tracing pipeline for a batch of cases, from requests to the students to notify."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import day_name, timestamp_ntz_literal
from cohortflow.functions.logic import first_match, present
from cohortflow.operators.columns import union_with_label
from cohortflow.operators.joins import find_colocated_occupants, find_coverage_gaps
from cohortflow.plans.tracing import buses, sessions
from cohortflow.plans.tracing.cases import (
    contact_period,
    requested_dates,
    validate_cases,
)
from cohortflow.plans.tracing.sessions import SESSION_KEY
from cohortflow.sources.school import School
from cohortflow.sources.store import StoredTable
from cohortflow.workspace import concurrently, materialize, materialize_as_table


@dataclass(frozen=True)
class TracingSettings:
    """Tracing options. A positive test excludes a student from other cases' contacts for `isolation_days`."""

    isolation_days: int = 10
    trace_buses: bool = True
    junior_rule_by_case: bool = False

    def __post_init__(self):
        if self.isolation_days < 0:
            raise ValueError("isolation_days cannot be negative")


class Trace:
    """The tracing stages for a batch of `cases`, which defaults to all of the school's cases.

    Each stage is computed lazily on first access, and stages with several downstream consumers are materialized.
    `boardings` overrides the school's bus files with other files or a loaded boardings table. Files that arrived
    after `received_by` are ignored.
    """

    def __init__(
        self,
        school: School,
        settings: TracingSettings = TracingSettings(),
        cases: DataFrame | None = None,
        boardings: DataFrame | StoredTable | None = None,
        received_by: datetime | None = None,
    ):
        self.school = school
        self.settings = settings
        self.requests = school.positive_cases if cases is None else cases
        self.has_all_cases = cases is None
        self._boardings = boardings
        self._received_by = received_by

    @cached_property
    def cases(self) -> DataFrame:
        return materialize(validate_cases(self.requests))

    @cached_property
    def passengers(self) -> DataFrame:
        source = self.school.feed_files if self._boardings is None else self._boardings
        return materialize_as_table(
            buses.passengers(source, requested_dates(self.cases), self._received_by)
        )

    @cached_property
    def _records(self) -> sessions.TracingRecords:
        return sessions.load_tracing_records(self.school, contact_period(self.cases))

    @cached_property
    def own_sessions(self) -> DataFrame:
        return materialize_as_table(sessions.case_sessions(self._records, self.cases))

    @cached_property
    def collected_sessions(self) -> DataFrame:
        return materialize_as_table(
            sessions.collected_sessions(self._records, self.cases, self.own_sessions)
        )

    @cached_property
    def exposed_sessions(self) -> DataFrame:
        return self.collected_sessions.where(~F.col("removed")).drop("removed")

    @cached_property
    def classroom_contacts(self) -> DataFrame:
        junior_rule_by_case = self.settings.junior_rule_by_case
        contacts = sessions.classroom_contacts(
            self._records, self.cases, self.exposed_sessions, junior_rule_by_case
        )
        return materialize_as_table(contacts)

    @cached_property
    def _contact_days(self) -> DataFrame:
        """The dates on which a case had classroom contacts. Buses are traced only on these dates.

        Every caller also needs `passengers`, so the bus files are parsed concurrently.
        """
        cases = self.cases.select("case_id", "campus", "infected_id")
        contacts, _ = concurrently(
            self.school.spark, lambda: self.classroom_contacts, lambda: self.passengers
        )
        daily_counts = contacts.groupBy("case_id", "session_date").agg(
            F.count_distinct("student_id").alias("contacts")
        )
        return daily_counts.join(cases, "case_id")

    @cached_property
    def bus_feed_gaps(self) -> DataFrame:
        """The contact days for which the case's campus has no boarding records."""
        gaps = find_coverage_gaps(
            self._contact_days, self.passengers, ["campus", "session_date"]
        )
        return gaps.select("case_id", "session_date", "campus", "contacts")

    @cached_property
    def bus_contacts(self) -> DataFrame:
        """The other passengers on the rides that an infected student took on their contact days."""
        case_rides = self._contact_days.select(
            "case_id", "session_date", "infected_id"
        ).join(
            self.passengers.withColumnRenamed("student_id", "infected_id"),
            ["infected_id", "session_date"],
        )
        ride_passengers = find_colocated_occupants(
            case_rides, self.passengers, buses.RIDE_KEY, "student_id"
        )
        return ride_passengers.where(
            F.col("student_id") != F.col("infected_id")
        ).select("case_id", "session_date", "campus", "trip", "student_id")

    @cached_property
    def outcomes(self) -> DataFrame:
        """The status of each case: 'rejected' with its `problem`, 'withheld' with its `missing_dates`, or 'traced'.

        A case is withheld while the bus feed has gaps, because a contact list with missing passengers would be
        mistaken for a complete one.
        """
        if self.settings.trace_buses:
            missing_dates = F.array_join(
                F.sort_array(F.collect_list(F.col("session_date").cast("string"))), ", "
            )
            gaps = self.bus_feed_gaps.groupBy("case_id").agg(
                missing_dates.alias("missing_dates")
            )
            cases = self.cases.join(gaps, "case_id", "left")
        else:
            cases = self.cases.withColumn("missing_dates", F.lit(None).cast("string"))
        status_rules = [
            (F.isnotnull("problem"), "rejected"),
            (F.isnotnull("missing_dates"), "withheld"),
        ]
        status = first_match(status_rules, "traced").alias("status")
        outcomes = cases.select(
            "case_id", "reported_at", "infected_id", status, "problem", "missing_dates"
        )
        return materialize_as_table(outcomes)

    @cached_property
    def _traced_cases(self) -> DataFrame:
        return self.outcomes.where(F.col("status") == "traced").select(
            "case_id", "reported_at", "infected_id"
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The contacts of traced cases from every source, before excluding students in isolation."""
        manual_student_id = F.explode(
            F.array_distinct(F.array_compact("extra_student_ids"))
        ).alias("student_id")
        sources = {
            "class": self.classroom_contacts.drop("year_level"),
            "manual": self.cases.select("case_id", manual_student_id),
        }
        if self.settings.trace_buses:
            sources["bus"] = self.bus_contacts.select(
                "case_id", "session_date", "student_id"
            ).distinct()
        candidates = union_with_label("source", sources).join(
            self._traced_cases, "case_id"
        )
        return candidates.where(~F.col("student_id").eqNullSafe(F.col("infected_id")))

    def _against_isolation(self, how: str) -> DataFrame:
        """Semi or anti join the candidates with the recent tests that were known before their case was reported."""
        tests = self.school.positive_cases.groupBy(
            F.col("student_id").alias("tested_id"), "test_date"
        ).agg(F.min("reported_at").alias("known_since"))
        is_isolating = (
            (F.col("student_id") == F.col("tested_id"))
            & (F.col("known_since") < F.col("reported_at"))
            & (
                F.datediff(F.col("reported_at").cast("date"), "test_date")
                <= self.settings.isolation_days
            )
        )
        return self._candidates.join(tests, is_isolating, how)

    @cached_property
    def _contacts(self) -> DataFrame:
        return self._against_isolation("left_anti")

    def settle(self) -> "Trace":
        """Materialize the final contacts. Call this before deriving more than one output from them."""
        self._contacts = materialize_as_table(self._contacts)
        return self

    @cached_property
    def contacts(self) -> DataFrame:
        """The students to notify, with one row per class session, bus day or manual entry that exposed them."""
        return self._contacts.select(
            "case_id",
            "source",
            "session_date",
            "class_code",
            "period_number",
            "student_id",
            day_name("session_date").alias("day_name"),
        )

    @cached_property
    def contact_details(self) -> DataFrame:
        """The contacts enriched with class session details, for individual review."""
        session_details = sessions.add_session_details(
            self._records, self.exposed_sessions
        )
        in_class = F.col("source") == "class"
        return self.contacts.where(~in_class).unionByName(
            self.contacts.where(in_class).join(session_details, SESSION_KEY),
            allowMissingColumns=True,
        )

    @cached_property
    def students(self) -> DataFrame:
        """Each case's distinct contacts, with the year in which the case was reported."""
        return self._contacts.select(
            "case_id", "student_id", F.year("reported_at").alias("file_year")
        ).distinct()

    def exposures(self, reported_before: datetime | None = None) -> DataFrame:
        """Return distinct exposures by date, infected student and contact. Manual contacts use the report date."""
        contacts = self._contacts
        if reported_before is not None:
            contacts = contacts.where(
                F.col("reported_at") < timestamp_ntz_literal(reported_before)
            )
        contact_date = F.coalesce("session_date", F.col("reported_at").cast("date"))
        return contacts.select(
            contact_date.alias("contact_date"), "infected_id", "student_id"
        ).distinct()

    @cached_property
    def changes(self) -> DataFrame:
        """The audit trail of sessions and students added to or removed from a case's own classes, by `action`."""

        def label_actions(
            df: DataFrame, rules: list[tuple[Column, str]], *columns: str
        ) -> DataFrame:
            return df.select(first_match(rules).alias("action"), *columns).where(
                present("action")
            )

        origin, source = F.col("origin"), F.col("source")
        session_changes = label_actions(
            self.collected_sessions.join(self._traced_cases, "case_id", "left_semi"),
            [
                (F.col("removed"), "period_removed"),
                (origin == "shared_room", "shared_room_added"),
                (origin == "manual", "manual_session_added"),
            ],
            *SESSION_KEY,
        )
        addition_rules = [
            (source == "bus", "bus_passenger_added"),
            (source == "manual", "manual_student_added"),
        ]
        added_students = label_actions(
            self._candidates, addition_rules, "case_id", "session_date", "student_id"
        )
        isolating_students = (
            self._against_isolation("left_semi")
            .select("case_id", "student_id")
            .distinct()
        )
        return (
            session_changes.unionByName(added_students, allowMissingColumns=True)
            .unionByName(
                isolating_students.withColumn("action", F.lit("isolating_removed")),
                allowMissingColumns=True,
            )
            .select(
                "case_id",
                "action",
                "session_date",
                "class_code",
                "period_number",
                "student_id",
            )
        )
