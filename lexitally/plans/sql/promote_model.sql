, unseen AS (
    SELECT * FROM test_docs d WHERE NOT EXISTS (SELECT 1 FROM docs t WHERE t.split = 'train' AND t.content = d.content)
),
stored_sums AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM test_tf f CROSS JOIN stored_classes c
    LEFT JOIN stored_term_counts tc ON tc.label = c.label AND tc.term = f.term GROUP BY 1, 2
),
stored_predictions AS (
    SELECT d.doc_id, d.actual, c.label AS predicted FROM test_docs d CROSS JOIN stored_classes c
    LEFT JOIN stored_sums s ON s.doc_id = d.doc_id AND s.label = c.label
    QUALIFY row_number() OVER (PARTITION BY d.doc_id ORDER BY round(log10(c.prior) + coalesce(s.s, 0), 6) DESC, c.label) = 1
),
marks AS (
    SELECT 'stored' AS model, p.doc_id, p.predicted = p.actual AS hit FROM stored_predictions p
    UNION ALL SELECT 'fresh', p.doc_id, p.predicted = p.actual FROM predictions p
),
results AS (
    SELECT m.model, count(u.doc_id) AS n_test, count(u.doc_id) FILTER (WHERE k.hit) AS correct
    FROM (VALUES ('stored'), ('fresh')) m(model) LEFT JOIN marks k USING (model) LEFT JOIN unseen u USING (doc_id) GROUP BY 1
)
SELECT model, n_test::BIGINT, correct::BIGINT, correct::DOUBLE / nullif(n_test, 0) AS accuracy,
       (model = 'fresh') = ((SELECT correct FROM results WHERE model = 'fresh') > (SELECT correct FROM results WHERE model = 'stored')) AS active
FROM results
