"""Explicit schemas and join keys for the source tables. Schemas are never inferred."""

SEMESTER_KEY = ["file_year", "file_semester"]
CLASS_KEY = [*SEMESTER_KEY, "class_code"]
ENROLMENT_KEY = ["student_id", *CLASS_KEY]
STUDENT_YEAR_KEY = ["student_id", "file_year"]
TIMETABLE_DAY_KEY = [*SEMESTER_KEY, "day_number"]
TIMETABLE_SLOT_KEY = [*TIMETABLE_DAY_KEY, "period_number"]

TABLE_SCHEMAS = {
    "community": """
        id bigint, title string, given1 string, preferred string, surname string, gender string,
        email string, occup_email string, default_email_code string,
        spouse_id bigint, spouse_flag boolean, deceased_flag boolean, address_id bigint,
        address struct<
            address1: string, suburb: string, state: string, post_code: string, address_comma: string,
            country_code: string, country_name: string, valid_flag: boolean>,
        constituencies array<string>, past_last_year_level int, future_status string,
        staff_code string, staff_active boolean, emergency_code string,
        medicare_no string, avatar_file_id bigint, avatar_file_uuid string, thumbnail binary
    """,
    "student_contacts": """
        student_id bigint, linked_id bigint, contact_type string,
        lives_with_flag boolean, parent_flag boolean, normal_mail_flag boolean,
        relationship string, portal_approval string
    """,
    "student_years": """
        student_id bigint, file_year int, campus string, year_level int, status string, house string, tutor string,
        leaving_date date, activities array<string>,
        national_tests array<struct<domain: string, year_level: int, scaled_score: decimal(16,2)>>,
        progress_tests array<struct<test_level: string, date_complete: timestamp_ntz, percentile: decimal(16,2)>>
    """,
    "subject_classes": """
        class_seq bigint, file_year int, file_semester int, class_code string, campus string, file_type string,
        description string, assessment_code string, learning_area_code string, normal_year_level int,
        staff_id bigint, second_staff_id bigint, full_year_listed boolean, lms_excluded boolean,
        summary string, faculty_heading string, criteria array<string>
    """,
    "student_classes": """
        student_id bigint, file_year int, file_semester int, class_code string,
        start_date timestamp_ntz, stop_date timestamp_ntz, report_comment string
    """,
    "student_results": """
        student_id bigint, file_year int, file_semester int, class_code string,
        area_seq int, heading string, result_group string, result_type string, result string
    """,
    "timetable": """
        timetable_seq bigint, file_year int, file_semester int, class_code string, day_number int, period_number int,
        room string, staff_id bigint, lesson string, time_from int, time_to int, attendance_enabled boolean
    """,
    "absence_events": """
        event_seq bigint, student_id bigint, event_date date, event_time int, event_type string, in_out_status string,
        reason_code string, event_comment string, superseded_by_seq bigint, recorded_at timestamp_ntz
    """,
    "school_diary": """
        entry_seq bigint, kind string, campus string, entry_date date, period_number int, period_code string,
        class_code string, staff_id bigint, teacher_code string, calendar_type string, description string,
        recorded_at timestamp_ntz
    """,
    "positive_cases": """
        case_id bigint, reported_at timestamp_ntz, campus string, student_id bigint, staff_id bigint, year_level int,
        contact_date date, days_prior int, contact_date_list string, test_date date, test_comment string,
        extra_sessions array<struct<
            class_code: string, session_date: date, period_number: int, time_from: int, time_to: int>>,
        removed_periods array<struct<session_date: date, period_number: int>>,
        extra_student_ids array<bigint>
    """,
    "interview_slots": """
        slot_seq bigint, cycle_code string, file_year int, session_date date, description string,
        time_start timestamp_ntz, staff_id bigint, available_flag boolean, student_id bigint, contact_id bigint
    """,
    "feed_files": """
        file_id bigint, feed string, campus string, file_name string, received_at timestamp_ntz, content string
    """,
    "wellbeing_episodes": """
        episode_seq bigint, student_id bigint, opened_on date, closed_on date, concern string, staff_id bigint
    """,
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
