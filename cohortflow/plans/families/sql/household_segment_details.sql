SELECT
    h.*,
    p.title AS primary_title, p.gender AS primary_gender, p.parent AS primary_is_parent,
    p.future_parent AS primary_is_future_parent, p.alumnus AS primary_is_alumnus,
    p.past_last_year_level AS primary_past_last_year_level,
    s.title AS spouse_title, s.gender AS spouse_gender, s.parent AS spouse_is_parent,
    s.future_parent AS spouse_is_future_parent, s.alumnus AS spouse_is_alumnus,
    s.past_last_year_level AS spouse_past_last_year_level
FROM household_segments h
JOIN household_members p ON p.id = primary_id
LEFT JOIN household_members s ON s.id = spouse_id
