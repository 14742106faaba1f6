, ranked AS (
    SELECT doc_id, label, score,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) AS r
    FROM scores
),
pair AS (
    SELECT a.doc_id, a.label AS predicted, b.label AS runner_up
    FROM ranked a JOIN ranked b ON b.doc_id = a.doc_id AND b.r = 2 WHERE a.r = 1
),
contrib AS (
    SELECT f.doc_id, f.term, f.tf,
           f.tf * (log10(coalesce(tp.n, 1)::DOUBLE / cp.n_tokens) - log10(coalesce(tr.n, 1)::DOUBLE / cr.n_tokens)) AS contribution
    FROM test_tf f JOIN pair p USING (doc_id)
    JOIN classes cp ON cp.label = p.predicted JOIN classes cr ON cr.label = p.runner_up
    LEFT JOIN term_counts tp ON tp.label = p.predicted AND tp.term = f.term
    LEFT JOIN term_counts tr ON tr.label = p.runner_up AND tr.term = f.term
)
SELECT doc_id, rank::INTEGER AS rank, term, tf, contribution FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY contribution DESC, term) AS rank FROM contrib
) WHERE rank <= 5
