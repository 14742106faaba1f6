, dd AS (SELECT doc_id, label, epoch_us(modification_time) // 86400000000 AS day FROM docs WHERE split = 'train'),
days AS (SELECT day, count(*) AS n_test FROM dd GROUP BY 1),
btc AS (
    SELECT y.day, k.label, k.term, count(*) AS n
    FROM days y JOIN dd d ON d.day < y.day JOIN kept k ON k.doc_id = d.doc_id AND k.split = 'train' GROUP BY 1, 2, 3
),
btt AS (SELECT day, label, sum(n) AS t FROM btc GROUP BY 1, 2),
bdc AS (SELECT y.day, d.label, count(*) AS dn FROM days y JOIN dd d ON d.day < y.day GROUP BY 1, 2),
bcls AS (
    SELECT c.day, c.label, c.dn::DOUBLE / sum(c.dn) OVER (PARTITION BY c.day) AS prior, t.t
    FROM bdc c JOIN btt t USING (day, label)
),
btf AS (
    SELECT d.day, k.doc_id, k.term, count(*) AS tf FROM kept k JOIN dd d USING (doc_id) WHERE k.split = 'train' GROUP BY 1, 2, 3
),
bts AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.t)) AS s
    FROM btf f JOIN bcls c ON c.day = f.day
    LEFT JOIN btc tc ON tc.day = f.day AND tc.label = c.label AND tc.term = f.term GROUP BY 1, 2
),
bsc AS (
    SELECT d.day, d.doc_id, d.label AS actual, c.label, log10(c.prior) + coalesce(s.s, 0) AS score
    FROM dd d JOIN bcls c ON c.day = d.day LEFT JOIN bts s ON s.doc_id = d.doc_id AND s.label = c.label
),
bp AS (SELECT * FROM bsc QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1),
right_ones AS (SELECT day, count(*) AS correct FROM bp WHERE label = actual GROUP BY 1)
SELECT DATE '1970-01-01' + day::INTEGER AS day,
       (SELECT sum(n_test) FROM days e WHERE e.day < d.day)::BIGINT AS train_docs,
       n_test::BIGINT AS n_test, coalesce(correct, 0)::BIGINT AS correct, coalesce(correct, 0)::DOUBLE / n_test AS accuracy
FROM days d LEFT JOIN right_ones USING (day) WHERE day > (SELECT min(day) FROM days)
