, fd AS (
    SELECT doc_id, label,
           CASE WHEN regexp_extract(file_name, '^([0-9]+)', 1) = '' THEN 0
                ELSE (right(regexp_extract(file_name, '^([0-9]+)', 1), 9)::BIGINT % 5)::INTEGER END AS fold
    FROM docs WHERE split = 'train'
),
folds AS (SELECT range::INTEGER AS fold FROM range(5)),
fk AS (SELECT f.fold, k.term, d.label FROM kept k JOIN fd d USING (doc_id) CROSS JOIN folds f
       WHERE k.split = 'train' AND d.fold <> f.fold),
ftc AS (SELECT fold, label, term, count(*) AS n FROM fk GROUP BY 1, 2, 3),
ftt AS (SELECT fold, label, sum(n) AS t FROM ftc GROUP BY 1, 2),
fdc AS (SELECT f.fold, d.label, count(*) AS dn FROM fd d CROSS JOIN folds f WHERE d.fold <> f.fold GROUP BY 1, 2),
fcls AS (SELECT c.fold, c.label, c.dn::DOUBLE / sum(c.dn) OVER (PARTITION BY c.fold) AS prior, t.t
         FROM fdc c JOIN ftt t USING (fold, label)),
ftf AS (SELECT d.fold, k.doc_id, k.term, count(*) AS tf FROM kept k JOIN fd d USING (doc_id)
        WHERE k.split = 'train' GROUP BY 1, 2, 3),
fts AS (SELECT f.fold, f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.t)) AS s
        FROM ftf f JOIN fcls c ON c.fold = f.fold
        LEFT JOIN ftc tc ON tc.fold = f.fold AND tc.label = c.label AND tc.term = f.term
        GROUP BY 1, 2, 3),
fsc AS (SELECT d.fold, d.doc_id, d.label AS actual, c.label, log10(c.prior) + coalesce(s.s, 0) AS score
        FROM fd d JOIN fcls c ON c.fold = d.fold
        LEFT JOIN fts s ON s.fold = d.fold AND s.doc_id = d.doc_id AND s.label = c.label),
fp AS (SELECT * FROM fsc QUALIFY row_number() OVER (PARTITION BY fold, doc_id ORDER BY round(score, 6) DESC, label) = 1),
fn AS (SELECT f.fold, count(d.doc_id)::BIGINT AS n_test FROM folds f LEFT JOIN fd d ON d.fold = f.fold GROUP BY f.fold),
fc AS (SELECT fold, count(*) FILTER (WHERE label = actual)::BIGINT AS correct FROM fp GROUP BY fold)
SELECT fn.fold, fn.n_test, coalesce(fc.correct, 0)::BIGINT AS correct,
       coalesce(fc.correct, 0)::DOUBLE / nullif(fn.n_test, 0) AS accuracy
FROM fn LEFT JOIN fc USING (fold)
