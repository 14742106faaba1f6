, stored AS (SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
                    regexp_extract(record_key, '@([^@]*)$', 1) AS term, value::BIGINT AS n
             FROM model_term_counts)
SELECT coalesce(s.label, f.label) AS label, coalesce(s.term, f.term) AS term, s.n AS stored_n, f.n AS fresh_n,
       CASE WHEN s.n IS NULL THEN 'added' WHEN f.n IS NULL THEN 'removed'
            WHEN s.n <> f.n THEN 'changed' ELSE 'same' END AS status
FROM stored s FULL JOIN term_counts f ON s.label = f.label AND s.term = f.term
