"""Resolve the organiser's codes to people, timetabled classes and courses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import decode_period, timetable_day
from cohortflow.functions.logic import present, nullify_placeholder_id
from cohortflow.functions.text import normalize_code, normalize_unaccented
from cohortflow.operators.changes import is_expired
from cohortflow.operators.identity import build_identity_lookup, resolve_identity
from cohortflow.operators.joins import salted_join
from cohortflow.plans.lms.courses import lms_courses
from cohortflow.plans.people import person_details, with_person
from cohortflow.plans.reliefs import organiser
from cohortflow.plans.reliefs.organiser import SCHOOL_DOMAIN
from cohortflow.sources.schemas import CLASS_KEY, TIMETABLE_SLOT_KEY
from cohortflow.sources.school import School
from cohortflow.workspace import materialize, materialize_as_table

RETENTION_DAYS = 365
RELIEF_KEY = [
    "relief_date",
    "period_number",
    "class_code",
    "absent_teacher_id",
    "relief_teacher_id",
]
NOTICE_KEY = ["relief_date", "class_code", "relief_teacher_id"]


def _emergency_codes(
    school: School, records: DataFrame, school_domain: str
) -> DataFrame:
    """Match emergency teachers by school email per file and code, counting candidates not also matched by staff code."""
    emergency_teachers = organiser.emergency_teachers(records, school_domain).where(
        "school_email"
    )
    active_staff = school.community.where("staff_active")
    return (
        emergency_teachers.select(
            "file_id",
            normalize_code("code").alias("code"),
            normalize_code("email").alias("email"),
        )
        .where(F.col("code") != "")
        .distinct()
        .join(
            build_identity_lookup(school.community, "emergency", email="occup_email"),
            "email",
        )
        .join(
            build_identity_lookup(
                active_staff, "both", code="staff_code", email="occup_email"
            ),
            ["code", "email"],
            "left",
        )
        .groupBy("file_id", "code")
        .agg(
            F.min("emergency_id").alias("emergency_id"),
            F.sum(F.col("emergency_count") - F.coalesce("both_count", F.lit(0))).alias(
                "further_candidates"
            ),
        )
    )


def _staff_codes(school: School) -> DataFrame:
    return build_identity_lookup(
        school.community.where("staff_active"), "staff", code="staff_code"
    )


def relief_identities(
    school: School, records: DataFrame, school_domain: str = SCHOOL_DOMAIN
) -> DataFrame:
    """Resolve each file's teacher codes to people by active staff code, falling back to emergency teacher email."""
    teacher_code = F.explode(
        F.array(F.upper("absent_teacher_code"), F.upper("relief_teacher_code"))
    )
    codes = (
        organiser.replacements(records)
        .select("file_id", teacher_code.alias("teacher_code"))
        .where(F.col("teacher_code") != "")
        .distinct()
        .withColumn("code", normalize_code("teacher_code"))
    )
    candidate_count = F.coalesce("staff_count", F.lit(0)) + F.coalesce(
        "further_candidates", F.lit(0)
    )
    return (
        salted_join(
            codes, _staff_codes(school), ["code"], spread_by=["file_id"], how="left"
        )
        .join(
            _emergency_codes(school, records, school_domain),
            ["file_id", "code"],
            "left",
        )
        .withColumns(
            {**resolve_identity("staff", "emergency"), "candidates": candidate_count}
        )
        .select(
            "file_id",
            "teacher_code",
            "staff_id",
            "emergency_id",
            "person_id",
            "matched_by",
            "candidates",
        )
    )


def _resolve_replacements(
    school: School, records: DataFrame, replacements: DataFrame, school_domain: str
) -> DataFrame:
    """Return replacements with a valid period and a resolved relief teacher, deduplicated across files."""
    normalized = materialize(
        replacements.select(
            "file_id",
            "relief_date",
            "class_code",
            decode_period("period_code").alias("period_number"),
            normalize_code("relief_teacher_code").alias("code"),
            normalize_code("absent_teacher_code").alias("absent_code"),
        ).where(present("period_number") & (F.col("code") != ""))
    )
    # Placeholder codes recur in every file and skew the join key, so look up each code once per file.
    code_occurrences = normalized.select(
        "file_id", F.explode(F.array("code", "absent_code")).alias("code")
    )
    staff = salted_join(
        code_occurrences.distinct(),
        _staff_codes(school),
        ["code"],
        ["file_id"],
        counted_in=code_occurrences,
    )
    absent_teachers = staff.select("file_id", "code", "staff_id").toDF(
        "file_id", "absent_code", "absent_teacher_id"
    )
    return (
        normalized.join(absent_teachers, ["file_id", "absent_code"], "left")
        .join(staff, ["file_id", "code"], "left")
        .join(
            _emergency_codes(school, records, school_domain),
            ["file_id", "code"],
            "left",
        )
        .withColumn(
            "relief_teacher_id", resolve_identity("staff", "emergency")["person_id"]
        )
        .where(present("relief_teacher_id"))
        .select(*RELIEF_KEY)
        .distinct()
    )


def daily_reliefs(
    school: School, records: DataFrame, as_of: date, school_domain: str = SCHOOL_DOMAIN
) -> DataFrame:
    """Build unexpired reliefs from organiser records, enriched with both teachers' details and the course.

    A replacement is kept only if its class and period match the timetable. It is then expanded to any other classes
    the absent teacher has in the same slot.
    """
    unexpired = organiser.replacements(records).where(
        ~is_expired("relief_date", as_of, RETENTION_DAYS)
    )
    resolved = materialize_as_table(
        _resolve_replacements(school, records, unexpired, school_domain)
    )
    resolved = resolved.withColumns(
        {
            **timetable_day("relief_date"),
            "plain_code": normalize_unaccented("class_code"),
        }
    )
    absent_teacher_id = nullify_placeholder_id("staff_id").alias("absent_teacher_id")
    lessons = school.timetable.select(
        *TIMETABLE_SLOT_KEY, "class_code", absent_teacher_id
    ).distinct()
    matched_lessons = resolved.drop("class_code").join(
        lessons.drop("absent_teacher_id").withColumn(
            "plain_code", normalize_unaccented("class_code")
        ),
        [*TIMETABLE_SLOT_KEY, "plain_code"],
    )
    same_slot_lessons = matched_lessons.drop("class_code").join(
        lessons, [*TIMETABLE_SLOT_KEY, "absent_teacher_id"]
    )
    reliefs = (
        matched_lessons.unionByName(same_slot_lessons)
        .select(*RELIEF_KEY, "file_year", "file_semester")
        .distinct()
    )

    teachers = school.community.select(
        "id",
        F.concat("preferred", F.lit(" "), "surname").alias("name"),
        F.col("occup_email").alias("email"),
    )
    contactable_teachers = person_details(
        teachers.dropna(), "relief_teacher", "id", "name", "email"
    ).drop("id")
    return (
        with_person(
            reliefs, teachers, "absent_teacher", ["name", "email"], spread_by=NOTICE_KEY
        )
        .join(contactable_teachers, "relief_teacher_id")
        .join(lms_courses(school), CLASS_KEY, "left")
        .select(
            *RELIEF_KEY,
            "course_id",
            "absent_teacher_name",
            "absent_teacher_email",
            "relief_teacher_name",
            "relief_teacher_email",
        )
    )


def relief_notices(reliefs: DataFrame) -> DataFrame:
    """Return one email notice per relief teacher, class and date, deduplicated across periods."""
    return reliefs.select(
        *NOTICE_KEY, "relief_teacher_name", "relief_teacher_email"
    ).distinct()


def relief_workload(reliefs: DataFrame) -> DataFrame:
    """Aggregate monthly workload per relief teacher, including the number of periods covering multiple teachers."""
    group_keys = ["relief_teacher_id", "month_start"]
    monthly_reliefs = materialize(
        reliefs.select(
            *RELIEF_KEY, F.trunc("relief_date", "month").alias("month_start")
        )
    )
    period_counts = (
        monthly_reliefs.groupBy(*group_keys, "relief_date", "period_number")
        .agg((F.min("absent_teacher_id") < F.max("absent_teacher_id")).alias("double"))
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("relief_date").alias("days"),
            F.count("*").alias("periods"),
            F.count_if("double").alias("double_booked"),
        )
    )
    coverage_counts = monthly_reliefs.groupBy(*group_keys).agg(
        F.count_distinct("class_code").alias("classes"),
        F.count_distinct("absent_teacher_id").alias("teachers_covered"),
    )
    return period_counts.join(coverage_counts, group_keys).select(
        *group_keys, "days", "periods", "classes", "teachers_covered", "double_booked"
    )
