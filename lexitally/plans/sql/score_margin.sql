, ranked AS (
    SELECT doc_id, label, score,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) AS r
    FROM scores
)
SELECT a.doc_id, a.label AS predicted, b.label AS runner_up, a.score - b.score AS margin
FROM ranked a LEFT JOIN ranked b ON b.doc_id = a.doc_id AND b.r = 2
WHERE a.r = 1
