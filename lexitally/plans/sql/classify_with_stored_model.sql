, sd AS (SELECT record_key AS label, CAST(trim(value) AS BIGINT) AS n_docs FROM model_doc_counts),
st AS (SELECT record_key AS label, value::BIGINT AS n_tokens FROM model_token_counts),
stc AS (SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
               regexp_extract(record_key, '@([^@]*)$', 1) AS term, value::BIGINT AS n FROM model_term_counts),
scls AS (SELECT sd.label, sd.n_docs::DOUBLE / sum(sd.n_docs) OVER () AS prior, st.n_tokens FROM sd JOIN st USING (label)),
s_tok AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM test_tf f CROSS JOIN scls c LEFT JOIN stc tc ON tc.label = c.label AND tc.term = f.term
    GROUP BY 1, 2
),
s_sc AS (
    SELECT d.doc_id, d.actual, c.label, log10(c.prior) + coalesce(s.s, 0) AS score
    FROM test_docs d CROSS JOIN scls c LEFT JOIN s_tok s ON s.doc_id = d.doc_id AND s.label = c.label
)
SELECT doc_id, actual, label AS predicted, score FROM s_sc
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1
