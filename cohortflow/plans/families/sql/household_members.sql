-- Everyone's ties to the school. The codes are those of current parents, future parents and former students.
SELECT
    id, title, gender, past_last_year_level,
    coalesce([upper(rtrim(entry, ' ')) FOR entry IN constituencies], []) AS codes,
    list_has_any(codes, ['@PC', 'PC']) AS parent, list_contains(codes, '@PF') AS future_parent,
    list_contains(codes, 'OS') AND coalesce(past_last_year_level, 0) >= 9 AS alumnus
FROM community
