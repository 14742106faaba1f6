, n AS (SELECT sum(n_docs)::DOUBLE AS n FROM doc_counts),
held AS (SELECT label, term, count(DISTINCT doc_id) AS k FROM kept WHERE split = 'train' GROUP BY 1, 2),
df AS (SELECT term, sum(k) AS docs, count(*) AS classes FROM held GROUP BY 1),
cells AS (
    SELECT d.term, d.docs, d.classes, c.n_docs / n.n AS pc, e.has,
           CASE WHEN e.has THEN coalesce(h.k, 0) ELSE c.n_docs - coalesce(h.k, 0) END / n.n AS pce,
           CASE WHEN e.has THEN d.docs ELSE n.n - d.docs END / n.n AS pe
    FROM df d CROSS JOIN doc_counts c CROSS JOIN n CROSS JOIN (VALUES (true), (false)) e(has)
    LEFT JOIN held h ON h.term = d.term AND h.label = c.label
),
bits AS (
    SELECT term, docs, classes, sum(CASE WHEN pce > 0 THEN pce * log2(pce / (pc * pe)) ELSE 0 END) AS b
    FROM cells GROUP BY 1, 2, 3
)
SELECT term, docs::BIGINT AS docs, classes::BIGINT AS classes, CASE WHEN b < 1e-12 THEN 0 ELSE b END AS information FROM bits
