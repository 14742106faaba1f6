, sd AS (SELECT record_key AS label, CAST(trim(value) AS BIGINT) AS n_docs FROM model_doc_counts),
st AS (SELECT record_key AS label, value::BIGINT AS n_tokens FROM model_token_counts),
stc AS (SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
               regexp_extract(record_key, '@([^@]*)$', 1) AS term, value::BIGINT AS n FROM model_term_counts),
inc AS (SELECT label, term, sum(n) AS n FROM (SELECT label, term, n FROM stc UNION ALL SELECT label, term, n FROM term_counts) GROUP BY 1, 2),
dd AS (SELECT label, sum(n_docs) AS n_docs FROM (SELECT label, n_docs FROM sd UNION ALL SELECT label, n_docs FROM doc_counts) GROUP BY 1),
tt AS (SELECT label, sum(n_tokens) AS n_tokens FROM (SELECT label, n_tokens FROM st UNION ALL SELECT label, n_tokens FROM token_totals) GROUP BY 1)
SELECT i.label, i.term, i.n::BIGINT AS n, dd.n_docs::BIGINT AS n_docs, tt.n_tokens::BIGINT AS n_tokens
FROM inc i LEFT JOIN dd USING (label) LEFT JOIN tt USING (label) WHERE i.n > 0
