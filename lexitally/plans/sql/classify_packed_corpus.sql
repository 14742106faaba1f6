, recs AS (
    SELECT row_number() OVER () AS rid,
           regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
           regexp_extract(record_key, '@([^@]*)$', 1) AS file_name,
           regexp_replace(CAST(body AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g') AS ascii_text
    FROM packed_corpus
),
rtf AS (
    SELECT rid, term, count(*) AS tf FROM (
        SELECT rid, unnest(regexp_extract_all(ascii_text, '[/a-zA-Z]+')) AS term FROM recs
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
),
rs AS (
    SELECT f.rid, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM rtf f CROSS JOIN stored_classes c LEFT JOIN stored_term_counts tc ON tc.label = c.label AND tc.term = f.term
    GROUP BY 1, 2
),
rsc AS (
    SELECT r.rid, r.label AS actual, r.file_name, c.label, log10(c.prior) + coalesce(rs.s, 0) AS score
    FROM recs r CROSS JOIN stored_classes c LEFT JOIN rs ON rs.rid = r.rid AND rs.label = c.label
)
SELECT actual || '/' || file_name AS doc_id, actual, label AS predicted, score FROM rsc
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY round(score, 6) DESC, label) = 1
