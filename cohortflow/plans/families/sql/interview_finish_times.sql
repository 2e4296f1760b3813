WITH living AS (
    SELECT id, spouse_id, title || ' ' || preferred || ' ' || surname AS full_name
    FROM community WHERE NOT deceased_flag
), bookings AS (
    SELECT
        staff_id, time_start, strftime(time_start, '%H:%M') AS starts,
        c.full_name || if(s.id IS NULL, '', ' & ' || s.full_name) || ' (' || k.given1 || ' ' || k.surname || ')'
            AS details
    FROM interview_slots
    JOIN community k ON k.id = student_id
    JOIN living c ON c.id = contact_id
    LEFT JOIN living s ON s.id = nullif(c.spouse_id, 0)
    WHERE cycle_code = '2022_3' AND session_date = DATE '2022-09-07' AND time_start IS NOT NULL AND details IS NOT NULL
)
SELECT
    staff_id, preferred AS staff_preferred, surname AS staff_surname,
    max(details) FILTER (starts = '15:30') AS slot_0330_pm,
    max(details) FILTER (starts = '15:38') AS slot_0338_pm,
    max(details) FILTER (starts = '15:46') AS slot_0346_pm,
    max(details) FILTER (starts = '15:54') AS slot_0354_pm,
    max(details) FILTER (starts = '16:02') AS slot_0402_pm,
    max(details) FILTER (starts = '16:10') AS slot_0410_pm,
    max(details) FILTER (starts = '16:18') AS slot_0418_pm,
    max(details) FILTER (starts = '16:26') AS slot_0426_pm,
    max(details) FILTER (starts = '16:34') AS slot_0434_pm,
    max(details) FILTER (starts = '16:42') AS slot_0442_pm,
    max(details) FILTER (starts = '16:50') AS slot_0450_pm,
    max(details) FILTER (starts = '16:58') AS slot_0458_pm,
    max(details) FILTER (starts = '17:06') AS slot_0506_pm,
    max(details) FILTER (starts = '17:14') AS slot_0514_pm,
    max(details) FILTER (starts = '17:22') AS slot_0522_pm,
    max(details) FILTER (starts = '17:30') AS slot_0530_pm,
    max(details) FILTER (starts = '17:38') AS slot_0538_pm,
    max(details) FILTER (starts = '17:46') AS slot_0546_pm,
    max(details) FILTER (starts = '17:54') AS slot_0554_pm,
    max(details) FILTER (starts = '18:02') AS slot_0602_pm,
    max(details) FILTER (starts = '18:10') AS slot_0610_pm,
    max(details) FILTER (starts = '18:18') AS slot_0618_pm,
    max(details) FILTER (starts = '18:26') AS slot_0626_pm,
    max(details) FILTER (starts = '18:34') AS slot_0634_pm,
    max(details) FILTER (starts = '18:42') AS slot_0642_pm,
    max(details) FILTER (starts = '18:50') AS slot_0650_pm,
    max(details) FILTER (starts = '18:58') AS slot_0658_pm,
    max(details) FILTER (starts = '19:06') AS slot_0706_pm,
    max(details) FILTER (starts = '19:14') AS slot_0714_pm,
    max(details) FILTER (starts = '19:22') AS slot_0722_pm,
    max(details) FILTER (starts = '19:30') AS slot_0730_pm,
    max(details) FILTER (starts = '19:38') AS slot_0738_pm,
    max(details) FILTER (starts = '19:46') AS slot_0746_pm,
    max(details) FILTER (starts = '19:54') AS slot_0754_pm,
    strftime(max(time_start) + INTERVAL 8 MINUTE, '%I:%M_%p') AS last_finish
FROM bookings
LEFT JOIN community ON id = staff_id
GROUP BY 1, 2, 3
