from datetime import date

import pytest

from cohortflow import School
from cohortflow.operators.regression import linear_model
from cohortflow.plans.attendance.teaching_time import semester_teaching_time
from cohortflow.table_functions import register_table_functions
from tests.builders import TODAY
from tests.comparison import assert_same_rows, physical_plan, collect_sorted


@pytest.fixture
def school(spark, data_root):
    school = School(spark, f"{data_root}/sf0.001")
    register_table_functions(school)
    return school


def assert_native_plan(df):
    plan = physical_plan(df)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    ), plan


def test_linear_model_table_function_matches_fit_linear_model(spark, school):
    points = spark.range(2_000).selectExpr(
        "if(id < 3, -id - 1, id % 300) AS key",
        "cast(if(id % 300 = 7, 5, hash(id) % 900 / 100) AS decimal(16,2)) AS x",
        "cast(if(id % 300 = 8, 5, hash(-id) % 9000 / 100) AS decimal(16,2)) AS y",
    )
    points.createOrReplaceTempView("points")
    result_df = spark.sql("""
        SELECT key, line.*
        FROM (
            SELECT key, count(*), sum(x), sum(y), sum(round(x * x, 2)), sum(round(y * y, 2)), sum(x * y)
            FROM points GROUP BY key
        ) s (key, n, x, y, xx, yy, xy), LATERAL linear_model(s.n, s.x, s.y, s.xx, s.yy, s.xy) line
    """)
    assert_same_rows(
        result_df, linear_model(points, ["key"], "x", "y").select(result_df.columns)
    )
    assert_native_plan(result_df)


def test_split_text_uses_literal_per_row_delimiters(spark, school, frame):
    delimiters = [". ", "|", "\\E", "$1", "aa", "😀", "\n", "[^x]", " "]
    cases = [(f"{sep}a & <b>{sep}{sep}aaa{sep}", sep) for sep in delimiters] + [
        ("", ","),
        ("whole", ","),
    ]
    frame(
        "text string, delimiter string", [*cases, (None, ","), ("a", None)]
    ).createOrReplaceTempView("asked")
    result_df = spark.sql(
        "SELECT * FROM asked, LATERAL split_text(asked.text, asked.delimiter)"
    )
    assert_same_rows(
        result_df,
        [
            (text, sep, *part)
            for text, sep in cases
            for part in enumerate(text.split(sep), start=1)
        ],
    )
    assert_native_plan(result_df)
    with pytest.raises(Exception, match="1 to 50 characters"):
        spark.sql("SELECT * FROM split_text('a', '')").collect()


def test_double_lesson_is_cancelled_only_when_both_periods_are_cancelled(school_of):
    def make_entry(month, day, **fields):
        return {"entry_date": date(2022, month, day), "class_code": "8SCI", **fields}

    school = school_of(
        subject_classes=[{}, {"campus": "Elsewhere"}],
        timetable=[
            {},
            {},
            {"period_number": 3, "time_to": 11 * 3600},
            {"class_code": "LOST", "time_to": None},
        ],
        school_diary=[
            make_entry(8, 24, kind="calendar", calendar_type="T_D1"),
            make_entry(9, 21, kind="calendar", calendar_type="T_D1"),
            make_entry(9, 21, kind="calendar", calendar_type="H_D0"),
            *(
                make_entry(8, day, kind="cancellation", period_code=code)
                for day, code in [(24, "1"), (24, "2"), (31, "1")] * 2
            ),
        ],
    )
    assert collect_sorted(
        semester_teaching_time(school, TODAY),
        "class_code",
        "status",
        "lessons",
        "minutes",
    ) == [
        ("8SCI", "cancelled", 1, 120),
        ("8SCI", "closed", 15, 1800),
        ("8SCI", "held", 2, 240),
        ("8SCI", "planned", 1, 120),
        ("8SCI", "unknown", 7, 840),
        ("LOST", "unknown", 26, 0),
    ]
