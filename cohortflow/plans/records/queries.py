"""Entry points that run the record maintenance jobs against a data directory. Writes go to a new work folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import text
from cohortflow.plans.records import deliveries, imports, photos
from cohortflow.plans.records.intake import FeedStore
from cohortflow.sources.school import EXTRACT_TIME, School
from cohortflow.workspace import new_work_folder


def avatar_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all upload receipts and return each user's current avatar file."""
    school = School(spark, data_dir)
    return imports.sync_avatars(
        school, school.feed_files, new_work_folder(spark, "avatars")
    )


def custom_field_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all online applications and return students' health-card numbers."""
    school = School(spark, data_dir)
    return imports.import_health_cards(
        school, school.feed_files, new_work_folder(spark, "medical")
    )


def profile_image_extract(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Extract the photos of all current students and staff, and report users without a photo."""
    school = School(spark, data_dir)
    requests = photos.current_users(school, as_of.year)
    return photos.extract_profile_images(
        school, requests, new_work_folder(spark, "photos")
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's rejected line count and whether it is empty, unreadable or a duplicate."""
    return deliveries.build_delivery_report(School(spark, data_dir).feed_files)


def feed_store_intake(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Ingest bus and relief files with cutoffs 5, 2 and 0 weeks before `as_of`; return the index by file and date."""
    files = School(spark, data_dir).feed_files
    store = FeedStore(spark, new_work_folder(spark, "feeds"))
    for weeks in (5, 2, 0):
        store.take_in(files, as_of - timedelta(weeks=weeks))
    return store.index()


def split_to_rows(
    spark: SparkSession, data_dir: str, delimiter: str = ". "
) -> DataFrame:
    """Split each document's text on `delimiter` into numbered rows."""
    return text.split_to_rows(
        School(spark, data_dir).documents.select("doc_id", "text"), "text", delimiter
    )
