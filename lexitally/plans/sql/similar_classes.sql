, both_docs AS (
    SELECT label, ascii_text AS text FROM docs WHERE split = 'train'
    UNION ALL
    SELECT regexp_replace(label, '^\s+|\s+$', '', 'g'), coalesce(text, '') FROM current_feed WHERE label IS NOT NULL
),
words AS (
    SELECT * FROM (SELECT label, unnest(regexp_extract_all(text, '[/a-zA-Z]+')) AS term FROM both_docs)
    WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND')
),
sizes AS (SELECT label, count(*) AS tokens FROM words GROUP BY 1),
overall AS (SELECT term, count(*)::DOUBLE / (SELECT count(*) FROM words) AS share FROM words GROUP BY 1),
counted AS (SELECT label, term, count(*) AS n FROM words GROUP BY 1, 2),
-- One value for every class and every term.
vectors AS (
    SELECT s.label, o.term, coalesce(c.n, 0)::DOUBLE / s.tokens - o.share AS x
    FROM sizes s CROSS JOIN overall o LEFT JOIN counted c ON c.label = s.label AND c.term = o.term
),
norms AS (SELECT label, sqrt(sum(x * x)) AS norm FROM vectors GROUP BY 1),
cosines AS (
    SELECT a.label, b.label AS other, sum(a.x * b.x) AS dot
    FROM vectors a JOIN vectors b ON a.term = b.term AND a.label <> b.label GROUP BY 1, 2
),
ranked AS (
    SELECT c.label, c.other, CASE WHEN m.norm * n.norm > 0 THEN dot / (m.norm * n.norm) ELSE 0 END AS similarity
    FROM cosines c JOIN norms m ON m.label = c.label JOIN norms n ON n.label = c.other
),
closest AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY label ORDER BY round(similarity, 9) DESC, other) = 1)
SELECT s.label, (SELECT count(*) FROM both_docs d WHERE d.label = s.label) AS docs, s.tokens, c.other AS closest, c.similarity
FROM sizes s LEFT JOIN closest c ON c.label = s.label
