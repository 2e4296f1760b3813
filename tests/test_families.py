from datetime import datetime

from cohortflow.plans.families import households, interviews
from tests.builders import TODAY
from tests.comparison import collect_sorted

HOME = {
    "address_comma": "1 Example St",
    "suburb": "",
    "state": "SA",
    "post_code": "5000",
    "country_code": " ",
}
PARENT = {"constituencies": [None, "@pc "]}
ALUMNUS = {"constituencies": ["OS"], "past_last_year_level": 9}


def make_couple(primary_id, primary, spouse):
    return [
        {
            "id": primary_id,
            "address_id": primary_id,
            "address": HOME,
            "spouse_id": primary_id + 1,
            **primary,
        },
        {"id": primary_id + 1, "spouse_flag": True, **spouse},
    ]


def test_household_is_assigned_first_matching_segment(school_of):
    links = [(100, 40), (9, 41), (9, 41), (9, 40), (7, 50)]
    school = school_of(
        community=[
            *make_couple(10, PARENT, ALUMNUS),
            *make_couple(20, {}, {**ALUMNUS, "constituencies": ["OS", "PC"]}),
            *make_couple(30, {**ALUMNUS, "constituencies": ["OS", "@PF"]}, {}),
            *make_couple(40, ALUMNUS, {}),
            *make_couple(50, {**ALUMNUS, "past_last_year_level": 8}, {}),
            *make_couple(
                60, {**PARENT, "address": {"address_comma": "silent address "}}, {}
            ),
            {"id": 9, "future_status": "enr"},
            {"id": 100, "future_status": "ENR"},
            {"id": 7, "future_status": "WDN"},
        ],
        student_contacts=[
            {"student_id": student_id, "linked_id": linked_id}
            for student_id, linked_id in links
        ],
    )
    segments = collect_sorted(
        households.household_segments(school),
        "primary_id",
        "group_code",
        "enrolled_ids",
    )
    assert segments == [
        (10, "CP", None),
        (20, "CPOS", None),
        (30, "FPOS", None),
        (40, "FPENR", "9,9,9,100"),
    ]


def test_directory_formats_emails_and_addresses(school_of):
    both_emails = {"default_email_code": "b", "occup_email": "work@x.example"}
    school = school_of(
        community=make_couple(
            10, {**both_emails, "email": "home@x.example"}, {**both_emails, "email": ""}
        )
        + make_couple(
            20, both_emails, {"spouse_flag": None, "email": "ignored@x.example"}
        )
    )
    assert collect_sorted(
        households.household_directory(school),
        "primary_email",
        "spouse_email",
        "locality",
        "country",
    ) == [
        (None, None, "SA 5000", "Australia"),
        ("work@x.example;home@x.example", "work@x.example", "SA 5000", "Australia"),
    ]


PEOPLE = [
    {"id": 1, "given1": "Kit", "surname": "Ash"},
    {"id": 10, "title": "Dr", "preferred": "Jo", "surname": "Ash", "spouse_id": 11},
    {"id": 11, "title": "Mx", "preferred": "Lu", "surname": "Oak"},
    {"id": 12, "preferred": "Untitled", "surname": "Elm"},
    {"id": 13, "preferred": "Late", "deceased_flag": True, "spouse_id": 11},
]


def test_contact_number_falls_back_to_spouse_phone(school_of):
    school = school_of(
        community=PEOPLE,
        student_contacts=[{"student_id": 1, "linked_id": 10, "relationship": "Parent"}],
        feed_files=[
            {
                "feed": "call",
                "content": "header\n1\t10\t000 1\t2\n1\t11\t000 2\t1\n1\t13\t000 3\t1",
            }
        ],
        interview_slots=[
            {"student_id": 1, "contact_id": contact_id} for contact_id in (10, 10, 13)
        ]
        + [{}],
    )
    columns = [
        "contact_id",
        "contact_preferred",
        "contact_relationship",
        "spouse_relationship",
        "phone_number",
    ]
    assert collect_sorted(interviews.interview_contact_numbers(school), *columns) == [
        (None, None, None, None, None),
        (10, "Jo", "Parent", "No relationship", "000 2"),
        (13, None, "No relationship", None, None),
    ]


def test_interview_grid_is_sorted_chronologically_by_finish_time(school_of):
    bookings = [
        (900, 10, "15:30"),
        (900, 11, "16:02:30"),
        (900, 12, "19:54"),
        (901, 11, "12:30"),
        (902, 13, "15:30"),
    ]
    slots = [
        {
            "staff_id": staff_id,
            "student_id": 1,
            "contact_id": contact_id,
            "time_start": datetime.fromisoformat(f"{TODAY} {start}"),
        }
        for staff_id, contact_id, start in bookings
    ]
    grid_df = interviews.interview_finish_times(
        school_of(community=PEOPLE, interview_slots=slots), "2022_3", TODAY
    )
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in grid_df.collect()
    ] == [
        {"staff_id": 901, "last_finish": "12:38_PM"},
        {
            "staff_id": 900,
            "slot_0330_pm": "Dr Jo Ash & Mx Lu Oak (Kit Ash)",
            "slot_0402_pm": "Mx Lu Oak (Kit Ash)",
            "last_finish": "04:10_PM",
        },
    ]
