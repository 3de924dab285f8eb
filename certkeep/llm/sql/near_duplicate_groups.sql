WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM (${document_words}) WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
