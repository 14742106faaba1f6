, cur AS (
    SELECT * FROM doc_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, text ASC NULLS FIRST) = 1
),
targets AS (SELECT * FROM cur WHERE label IS NULL),
sd AS (SELECT record_key AS label, CAST(trim(value) AS BIGINT) AS n_docs FROM model_doc_counts),
st AS (SELECT record_key AS label, value::BIGINT AS n_tokens FROM model_token_counts),
stc AS (SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
               regexp_extract(record_key, '@([^@]*)$', 1) AS term, value::BIGINT AS n FROM model_term_counts),
scls AS (SELECT sd.label, sd.n_docs::DOUBLE / sum(sd.n_docs) OVER () AS prior, st.n_tokens FROM sd JOIN st USING (label)),
ftok AS (
    SELECT doc_id, term, count(*) AS tf FROM (
        SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[/a-zA-Z]+')) AS term FROM targets
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
),
fs AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM ftok f CROSS JOIN scls c LEFT JOIN stc tc ON tc.label = c.label AND tc.term = f.term GROUP BY 1, 2
),
fsc AS (
    SELECT t.doc_id, t.event_time, t.received_at, c.label, log10(c.prior) + coalesce(fs.s, 0) AS score
    FROM targets t CROSS JOIN scls c LEFT JOIN fs ON fs.doc_id = t.doc_id AND fs.label = c.label
),
feed_predictions AS (
    SELECT doc_id, label AS predicted, score, timezone('UTC', event_time) AS event_time, timezone('UTC', received_at) AS received_at
    FROM fsc QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1
)
, hp AS (SELECT date_trunc('hour', event_time) AS hour, predicted FROM feed_predictions)
SELECT hour, predicted, count(*)::BIGINT AS docs,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM hp GROUP BY hour, predicted
