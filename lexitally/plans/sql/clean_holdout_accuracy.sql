, flagged AS (
    SELECT p.*, EXISTS (SELECT 1 FROM docs t WHERE t.split = 'train' AND t.content = d.content) AS leaked
    FROM predictions p JOIN test_docs d USING (doc_id)
),
g AS (SELECT * FROM (VALUES ('leaked'), ('clean'), ('all')) v(grp))
SELECT grp AS "group",
       count(f.doc_id)::BIGINT AS n_test,
       count(f.doc_id) FILTER (WHERE f.predicted = f.actual)::BIGINT AS correct,
       correct::DOUBLE / nullif(n_test, 0) AS accuracy
FROM g LEFT JOIN flagged f
  ON g.grp = 'all' OR (g.grp = 'leaked' AND f.leaked) OR (g.grp = 'clean' AND NOT f.leaked)
GROUP BY grp
