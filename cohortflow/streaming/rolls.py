"""Streams that chase rolls: alerts for the office, a reminder for the teacher, and escalation if nothing comes of it.

Two things change the state of a day's rolls: a diary entry, which may be weeks late, and the passing of a deadline. The
entries are kept in a table by day, and the deadlines that are still ahead as alarms in the stream's state. Whichever
happens, just that day is worked out afresh. The timetable is read when a stream starts, so restart it after a change.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.dates import add_minutes, timetable_day, timestamp_ntz_literal
from cohortflow.functions.logic import first_match, is_true, present
from cohortflow.plans.attendance import deadlines, diary
from cohortflow.plans.attendance.deadlines import REMINDER_KEY
from cohortflow.plans.attendance.diary import DATED_PERIOD_KEY, is_kind
from cohortflow.plans.attendance.rolls import DEFAULT_DELAY_MINUTES
from cohortflow.sources.schemas import TIMETABLE_DAY_KEY
from cohortflow.sources.school import School
from cohortflow.sources.store import (
    AggregateTable,
    StoredTable,
    partition_by_day,
    partition_by_week,
    day_partitions,
)
from cohortflow.streaming.clock import (
    Clock,
    create_timer_stream,
    event_time,
    create_tick_stream,
    clock_to_column,
)
from cohortflow.streaming.runner import start_stream
from cohortflow.workspace import materialize_as_table

DEFAULT_ESCALATION_TIMEOUT_MINUTES = 60
DEFAULT_LATENESS_MINUTES = 10

_ANNOUNCEMENTS_DIR = "announcements"
_ANNOUNCEMENT_SCHEMA = (
    "lesson_date date, class_code string, period_number int, deadline timestamp_ntz"
)
# How long the join remembers an answer. Cancellations that are entered further ahead are found in the stored answers.
_ANSWER_RETENTION = "INTERVAL 1 DAY"


def alerts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/alerts", partition_by_day("lesson_date"))


def reminders_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/reminders", partition_by_day("lesson_date")
    )


def outbox_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/outbox", partition_by_week("lesson_date"))


def escalation_log(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/escalations", partition_by_week("lesson_date")
    )


def track_missing_rolls(
    school: School,
    entries: DataFrame,
    output_dir: str,
    first_date: date,
    clock: Clock,
    delay_minutes: int = DEFAULT_DELAY_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep `alerts` for the periods from `first_date` on that weren't marked within `delay_minutes` of their lesson.

    A deadline that passes raises an alert, a late roll revises it and a cancellation withdraws it. New alerts are also
    added, at least once, to the plain Parquet folder `announcements`, for other streams to follow.
    """

    def revise(
        overdue: DataFrame, facts: DataFrame, days: Sequence[date], now: datetime
    ) -> None:
        table = alerts_table(overdue.sparkSession, output_dir)
        partitions = day_partitions(days)
        status = (
            F.when(F.isnull("first_roll_at"), "missing")
            .otherwise("late")
            .alias("status")
        )
        alerts = materialize_as_table(
            overdue.select(*DATED_PERIOD_KEY, "deadline", status, "first_roll_at")
        )
        new = (
            alerts.join(table.read(partitions), DATED_PERIOD_KEY, "left_anti")
            if table.exists()
            else alerts
        )
        if not new.isEmpty():
            new.select(*DATED_PERIOD_KEY, "deadline").write.mode("append").parquet(
                f"{output_dir}/{_ANNOUNCEMENTS_DIR}"
            )
        table.replace(alerts, partitions)

    facts = deadlines.diary_facts(entries, diary.ROLL, diary.CANCELLATION).where(
        F.col("lesson_date") >= first_date
    )
    due = deadlines.weekly_deadlines(school, first_date, delay_minutes)
    return _monitor_overdue_rolls(
        facts,
        due,
        revise,
        [alerts_table(school.spark, output_dir)],
        output_dir,
        clock,
        interval,
    )


def send_roll_reminders(
    school: School,
    entries: DataFrame,
    output_dir: str,
    first_date: date,
    clock: Clock,
    delay_minutes: int = DEFAULT_DELAY_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the status of every overdue roll's reminder in `reminders`, and put each open one in the `outbox`.

    The outbox only grows, and gets one row per period and usual teacher at most, whatever happens to the status later
    and however often the stream is stopped. Whoever sends the mail logs a 'reminder' in the diary.
    """

    def revise(
        overdue: DataFrame, facts: DataFrame, days: Sequence[date], now: datetime
    ) -> None:
        spark = overdue.sparkSession
        in_years = F.col("file_year").isin(sorted({day.year for day in days}))
        of_the_days = school.replacing(
            absence_events=school.refreshed().absence_events.where(
                F.col("event_date").isin(days)
            ),
            student_classes=school.student_classes.where(in_years),
            subject_classes=school.subject_classes.where(in_years),
            timetable=school.timetable.where(in_years),
        )
        states = deadlines.reminder_states(of_the_days, overdue, facts)
        stored = reminders_table(spark, output_dir).replace(
            states, day_partitions(days)
        )
        letters = stored.where(F.col("status") == "open").select(
            *REMINDER_KEY,
            "deadline",
            "recipient_id",
            "recipient_email",
            timestamp_ntz_literal(now).alias("queued_at"),
        )
        outbox_table(spark, output_dir).insert_unseen(letters, REMINDER_KEY)

    kinds = (
        diary.ROLL,
        diary.CANCELLATION,
        diary.RELIEF,
        diary.TEACHER_ABSENCE,
        diary.REMINDER,
    )
    facts = deadlines.diary_facts(entries, *kinds).where(
        F.col("lesson_date") >= first_date
    )
    due = deadlines.weekly_deadlines(school, first_date, delay_minutes)
    tables = [
        table(school.spark, output_dir) for table in (reminders_table, outbox_table)
    ]
    return _monitor_overdue_rolls(
        facts, due, revise, tables, output_dir, clock, interval
    )


def _monitor_overdue_rolls(
    facts: DataFrame,
    due: DataFrame,
    revise: Callable[[DataFrame, DataFrame, Sequence[date], datetime], None],
    tables: Sequence[StoredTable],
    output_dir: str,
    clock: Clock,
    interval: str | None,
) -> StreamingQuery:
    """Call `revise` with the overdue periods and all facts of the days that got an entry or passed a deadline."""

    def history(spark: SparkSession) -> AggregateTable:
        return AggregateTable(
            spark,
            f"{output_dir}/facts",
            partition_by_week("lesson_date"),
            deadlines.first_recordings,
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        events = materialize_as_table(batch)
        stored = history(batch.sparkSession)
        days, now = events.agg(F.collect_set("lesson_date"), F.max("now")).first()
        if days or not all(table.exists() for table in tables):
            stored.add(events.where(present("kind")), batch_id)
            known = stored.read(stored.partitions_of(events)).where(
                F.col("lesson_date").isin(days)
            )
            known = materialize_as_table(known)
            now = now or datetime.min
            revise(deadlines.overdue_periods(due, known, now), known, days, now)

    # A campus's first roll of a day shows that it is open, and so sets the alarms for the rest of that day.
    due, day_key = materialize_as_table(due), ["campus", *TIMETABLE_DAY_KEY]
    bells = materialize_as_table(
        due.groupBy(*day_key).agg(F.collect_set("due_minute").alias("due_minutes"))
    )
    last_minute = due.agg(F.max("due_minute")).first()[0] or 0
    running = facts.where(
        is_kind(diary.ROLL) & (deadlines.deadline(last_minute) > clock_to_column(clock))
    )
    requests = running.withColumns(timetable_day("lesson_date")).join(bells, day_key)
    times = F.transform("due_minutes", deadlines.deadline)
    events = facts.unionByName(
        create_timer_stream(requests, ["campus", "lesson_date"], times, clock),
        allowMissingColumns=True,
    )
    tidied = [history(facts.sparkSession), *tables]
    return start_stream(
        events.withColumn("now", clock_to_column(clock)),
        apply_batch,
        output_dir,
        interval,
        tidied,
    )


def escalate_unanswered_rolls(
    alerts_dir: str,
    entries: DataFrame,
    output_dir: str,
    clock: Clock,
    patience_minutes: int = DEFAULT_ESCALATION_TIMEOUT_MINUTES,
    lateness_minutes: int = DEFAULT_LATENESS_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Log, once, each overdue roll that no reminder, roll or cancellation answered within `patience_minutes`.

    The stream of alerts that `track_missing_rolls` announces in `alerts_dir` is joined to the stream of answers. An
    alert waits in the join's state until the watermark, which is `lateness_minutes` behind the clock, has passed the
    end of its patience. Rows that arrive behind the watermark miss the join, but are not lost: such an alert is checked
    against the stored answers at once, and such an answer shows in `escalations`.
    """
    spark = entries.sparkSession
    now = clock_to_column(clock)
    # Written as a glob, the folder needn't exist yet.
    alerts = spark.readStream.schema(_ANNOUNCEMENT_SCHEMA).parquet(
        f"{alerts_dir}/{{{_ANNOUNCEMENTS_DIR}}}"
    )
    alerts = alerts.withColumn("escalate_at", add_minutes("deadline", patience_minutes))
    answers = deadlines.diary_facts(
        entries, diary.REMINDER, diary.ROLL, diary.CANCELLATION
    ).select(
        *DATED_PERIOD_KEY,
        F.col("recorded_at").alias("answered_at"),
        F.col("kind").alias("answer"),
    )
    answers = answers.where(present(*DATED_PERIOD_KEY))

    def clocked(rows: DataFrame, side: str, moment: Column) -> DataFrame:
        timed = rows.select(
            "*",
            F.to_json(F.struct(*DATED_PERIOD_KEY)).alias(side),
            event_time(moment).alias("time"),
        )
        # Ticks match nothing. With a constant key the optimiser would see that, and drop them before the watermark.
        unmatched = create_tick_stream(spark, clock, "time").select(
            F.concat(F.lit(side), "tick_number").alias(side), "time"
        )
        ticking = timed.unionByName(unmatched, allowMissingColumns=True)
        return ticking.withColumnRenamed("time", f"{side}_time").withWatermark(
            f"{side}_time", lateness
        )

    # An entry that is dated ahead must not move the watermark beyond the clock.
    lateness = f"{lateness_minutes} minutes"
    waits_until = F.col("waiting_time")
    heard = clocked(answers, "heard", F.least("answered_at", now)).select(
        "heard", "heard_time"
    )
    in_time = (F.col("heard_time") <= waits_until) & (
        F.col("heard_time") >= waits_until - F.expr(_ANSWER_RETENTION)
    )
    expired = (
        clocked(alerts, "waiting", F.col("escalate_at"))
        .join(heard, (F.col("waiting") == F.col("heard")) & in_time, "left")
        .where(F.isnull("heard"))
        .select(*alerts.columns, F.lit(True).alias("has_waited"))
    )
    behind = alerts.where(
        F.col("escalate_at") <= now - timedelta(minutes=lateness_minutes)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        events = materialize_as_table(batch)
        log = escalation_log(batch.sparkSession, output_dir)
        stored = _answers_table(batch.sparkSession, output_dir)
        stored.add(events.where(present("answer")), batch_id)
        # The first batch has no watermark to be behind, so all of its alerts are in the join.
        doubtful = events.where(
            present("deadline" if batch_id else "has_waited")
        ).select(alerts.columns)
        if not doubtful.isEmpty() or not log.exists():
            checked = doubtful.join(
                stored.read(stored.partitions_of(doubtful)), DATED_PERIOD_KEY, "left"
            )
            log.insert_unseen(
                checked.where(~_answered_in_time()).select(alerts.columns),
                DATED_PERIOD_KEY,
            )

    events = expired.unionByName(behind, allowMissingColumns=True).unionByName(
        answers, allowMissingColumns=True
    )
    tables = [_answers_table(spark, output_dir), escalation_log(spark, output_dir)]
    return start_stream(events, apply_batch, output_dir, interval, tables)


def read_escalations(spark: SparkSession, output_dir: str) -> DataFrame:
    """The logged escalations with their first answer so far, and their `status`.

    That is 'unanswered', 'answered' too late, or 'withdrawn' because an answer that was given in time came in late.
    """
    answers = _answers_table(spark, output_dir).read()
    status = first_match(
        [(_answered_in_time(), "withdrawn"), (present("answer"), "answered")],
        "unanswered",
    )
    return (
        escalation_log(spark, output_dir)
        .read()
        .join(answers, DATED_PERIOD_KEY, "left")
        .withColumn("status", status)
    )


def _answered_in_time() -> Column:
    return is_true(F.col("answered_at") <= F.col("escalate_at"))


def _answers_table(spark: SparkSession, output_dir: str) -> AggregateTable:
    def first_answers(answers: DataFrame) -> DataFrame:
        firsts = answers.groupBy(*DATED_PERIOD_KEY).agg(
            F.min(F.struct("answered_at", "answer")).alias("first")
        )
        return firsts.select(*DATED_PERIOD_KEY, "first.*")

    return AggregateTable(
        spark, f"{output_dir}/answers", partition_by_week("lesson_date"), first_answers
    )
