, v AS (SELECT count(DISTINCT term) AS v FROM term_counts),
lap_tokens AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10((coalesce(tc.n, 0) + 1)::DOUBLE / (c.n_tokens + (SELECT v FROM v)))) AS s
    FROM test_tf f CROSS JOIN classes c
    LEFT JOIN term_counts tc ON tc.label = c.label AND tc.term = f.term
    GROUP BY 1, 2
),
lap AS (
    SELECT d.doc_id, d.actual, c.label, log10(c.prior) + coalesce(l.s, 0) AS score
    FROM test_docs d CROSS JOIN classes c LEFT JOIN lap_tokens l ON l.doc_id = d.doc_id AND l.label = c.label
)
SELECT doc_id, actual, label AS predicted, score FROM lap
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1
