, all_train AS (
    SELECT label, k.term FROM kept k WHERE k.split = 'train'
    UNION ALL
    SELECT label, term FROM (
        SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
               unnest(regexp_extract_all(coalesce(text, ''), '[/a-zA-Z]+')) AS term
        FROM current_feed WHERE label IS NOT NULL
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND')
),
all_docs AS (
    SELECT label FROM docs WHERE split = 'train'
    UNION ALL
    SELECT regexp_replace(label, '^\s+|\s+$', '', 'g') FROM current_feed WHERE label IS NOT NULL
),
atc AS (SELECT label, term, count(*) AS n FROM all_train GROUP BY 1, 2),
acls AS (
    SELECT d.label, d.c::DOUBLE / sum(d.c) OVER () AS prior, t.t AS n_tokens
    FROM (SELECT label, count(*) AS c FROM all_docs GROUP BY 1) d
    LEFT JOIN (SELECT label, sum(n) AS t FROM atc GROUP BY 1) t USING (label)
),
targets AS (SELECT doc_id, coalesce(text, '') AS text FROM current_feed WHERE label IS NULL),
ttf AS (
    SELECT doc_id, term, count(*) AS tf FROM (
        SELECT doc_id, unnest(regexp_extract_all(text, '[/a-zA-Z]+')) AS term FROM targets
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
),
ts AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM ttf f CROSS JOIN acls c LEFT JOIN atc tc ON tc.label = c.label AND tc.term = f.term GROUP BY 1, 2
),
tsc AS (
    SELECT t.doc_id, c.label, log10(c.prior) + coalesce(ts.s, 0) AS score
    FROM targets t CROSS JOIN acls c LEFT JOIN ts ON ts.doc_id = t.doc_id AND ts.label = c.label
)
SELECT doc_id, label AS predicted, score FROM tsc
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1
