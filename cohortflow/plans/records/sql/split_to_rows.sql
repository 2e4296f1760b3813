SELECT doc_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS seq, unnest(pieces) AS value
FROM (SELECT doc_id, string_split(text, '. ') AS pieces FROM documents)
