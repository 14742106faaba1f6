, per_doc AS (
    SELECT d.split, d.label, d.doc_id, d.length, try(decode(d.content)) IS NOT NULL AS valid,
           (SELECT count(*) FROM kept k WHERE k.split = d.split AND k.doc_id = d.doc_id) AS tokens
    FROM docs d
)
SELECT split, label, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes,
       count(*) FILTER (WHERE length = 0)::BIGINT AS empty_files,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_utf8,
       count(*) FILTER (WHERE tokens = 0)::BIGINT AS no_token_files,
       sum(tokens)::BIGINT AS tokens, max(length)::BIGINT AS max_bytes,
       sum(tokens)::DOUBLE / count(*) AS mean_tokens
FROM per_doc GROUP BY 1, 2
