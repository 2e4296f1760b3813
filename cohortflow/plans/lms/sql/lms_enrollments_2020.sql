WITH courses AS (
    SELECT
        *, TIMESTAMP '2020-11-30' AS as_of,
        if(upper(rtrim(class_code, ' ')) IN ('8CBHPD', '8DHHPD', '9DKHPD', '9ETHPD', '9SKHPD'), class_code, '')
            AS section
    FROM lms_courses_2020
)
SELECT * FROM course_members
