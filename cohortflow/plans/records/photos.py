"""Bulk extracts of profile photos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import present
from cohortflow.operators.columns import union_with_label
from cohortflow.plans.people import students_in_year
from cohortflow.sources.exports import Export
from cohortflow.sources.school import School


def current_users(school: School, year: int) -> DataFrame:
    """Return the `user_id` of every student in `year`, regardless of status, and of all active staff."""
    students = students_in_year(school, year).select(
        F.col("student_id").alias("user_id")
    )
    return students.union(school.community.where("staff_active").select("id"))


def extract_profile_images(
    school: School, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the `photos` export in `output_dir` with the requested users' photos and return a per-user report.

    Photos are stored with their file names in a Parquet table to avoid writing millions of small files.
    """
    users = requests.select("user_id").distinct()
    photos = school.community.where(present("thumbnail")).select(
        F.col("id").alias("user_id"),
        F.concat(F.col("id").cast("string"), F.lit(".png")).alias("file_name"),
        F.col("thumbnail").alias("content"),
    )
    exported = Export(school.spark, output_dir, "photos").publish_parquet(
        photos.join(users, "user_id", "left_semi")
    )
    # The anti join for users without a photo needs only IDs, so the images aren't shuffled a second time.
    report = union_with_label(
        "found", {1: exported, 0: users.join(exported, "user_id", "left_anti")}
    )
    return report.select(
        "user_id",
        "found",
        "file_name",
        "content",
        F.length("content").alias("byte_count"),
    )
