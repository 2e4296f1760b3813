-- Mailable householders. The final list holds the markers that stand in the place of an address.
WITH people AS (
    SELECT
        *,
        CASE upper(rtrim(default_email_code, ' '))
            WHEN 'B' THEN occup_email || if(rtrim(occup_email, ' ') = '' OR rtrim(email, ' ') = '', '', ';') || email
            WHEN 'O' THEN occup_email
            ELSE email
        END AS mail
    FROM community
)
SELECT
    p.id AS primary_id, p.preferred AS primary_preferred, p.surname AS primary_surname, p.mail AS primary_email,
    s.id AS spouse_id, s.preferred AS spouse_preferred, s.surname AS spouse_surname, s.mail AS spouse_email,
    a.address1, trim(a.suburb || ' ' || a.state || ' ' || a.post_code, ' ') AS locality,
    CASE WHEN rtrim(a.country_code, ' ') = '' THEN 'Australia' ELSE a.country_name END AS country
FROM people p
JOIN (SELECT id, unnest(address) FROM community) a ON a.id = nullif(p.address_id, 0)
LEFT JOIN people s ON s.id = nullif(p.spouse_id, 0) AND s.spouse_flag
WHERE p.id > 0 AND NOT p.spouse_flag
    AND lower(rtrim(a.address_comma, ' ')) NOT IN ('', 'sa', 'silent address', '* deceased *', '* address unknown *')
