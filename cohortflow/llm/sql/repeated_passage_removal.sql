-- What is left of each document without the words under any 13-word window that an earlier document has too.
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed
    QUALIFY len(phrase) = 13
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
