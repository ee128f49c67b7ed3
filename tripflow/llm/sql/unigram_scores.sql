-- The table held_out lists the doc_id that are not learned from. The empty string is the end token.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS frequency FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(frequency) AS n_known,
    (SELECT coalesce(sum(frequency), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(frequency, 0) + 1) / (SELECT coalesce(sum(frequency + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
