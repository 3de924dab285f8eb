WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM occurrences),
dampings AS (
    SELECT doc_id, 50 + 50 * count(*) * any_value(documents) // any_value(terms) AS m
    FROM occurrences, corpus GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN dampings USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
