-- The columns of language_model_scores that do not depend on the learned weights.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' end')) AS token,
        crc32(doc_id::VARCHAR) % 10 = 0 AS held_out
    FROM (${document_words})
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    round(sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))), 4) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
