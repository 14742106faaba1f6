, sd AS (SELECT record_key AS label, CAST(trim(value) AS BIGINT) AS n_docs FROM model_doc_counts),
st AS (SELECT record_key AS label, value::BIGINT AS n_tokens_stored FROM model_token_counts),
sm AS (SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label, sum(value)::BIGINT AS s, count(*)::BIGINT AS c
       FROM model_term_counts GROUP BY 1),
lab AS (SELECT label FROM sd UNION SELECT label FROM st UNION SELECT label FROM sm)
SELECT lab.label, sd.n_docs, st.n_tokens_stored, coalesce(sm.s, 0)::BIGINT AS n_tokens_summed,
       coalesce(sm.c, 0)::BIGINT AS n_terms,
       coalesce(sd.n_docs IS NOT NULL AND st.n_tokens_stored IS NOT NULL AND sd.n_docs > 0
                AND st.n_tokens_stored = coalesce(sm.s, 0) AND coalesce(sm.s, 0) > 0, false) AS consistent
FROM lab LEFT JOIN sd USING (label) LEFT JOIN st USING (label) LEFT JOIN sm USING (label)
