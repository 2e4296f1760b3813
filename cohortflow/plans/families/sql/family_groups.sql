WITH RECURSIVE ties AS (
    SELECT id AS a, nullif(spouse_id, 0) AS b FROM community
    UNION
    SELECT student_id, linked_id FROM student_contacts WHERE parent_flag AND upper(rtrim(contact_type, ' ')) <> 'SCT'
), links AS (
    SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst
    FROM ties
    WHERE a IN (SELECT id FROM community) AND b IN (SELECT id FROM community)
), reached AS (
    SELECT id AS person_id, id AS relative FROM community
    UNION
    SELECT person_id, dst FROM reached JOIN links ON src = relative
)
SELECT person_id, min(relative) AS family_id, count(*) AS family_size
FROM reached
GROUP BY person_id
