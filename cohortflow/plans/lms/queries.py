"""Entry points that build the LMS feeds from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.dates import get_semester
from cohortflow.plans.lms import seats
from cohortflow.sources.school import EXTRACT_TIME, School, register_view
from cohortflow.workspace import new_work_folder

# Default as-of dates for the feeds. Each falls in the exam season of its rule set's year.
EXAM_SEASON_2022 = datetime(2022, 11, 15)
EXAM_SEASON_2020 = datetime(2020, 11, 30)


def lms_monthly_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students and teachers who need an LMS seat at the start of each month."""
    return seats.monthly_seats(School(spark, data_dir))
