, fed AS (
    SELECT doc_id, regexp_replace(label, '^\s+|\s+$', '', 'g') AS given, coalesce(text, '') AS text FROM current_feed
),
fed_tf AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[/a-zA-Z]+')) AS term FROM fed)
    WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
),
fed_terms AS (
    SELECT f.doc_id, c.label,
           sum(f.tf * log10((coalesce(t.n, 0) + 1)::DOUBLE / (c.n_tokens + (SELECT count(DISTINCT term) FROM term_counts)))) AS s
    FROM fed_tf f CROSS JOIN classes c LEFT JOIN term_counts t ON t.label = c.label AND t.term = f.term GROUP BY 1, 2
),
fed_ranked AS (
    SELECT f.doc_id, f.given, c.label, log10(c.prior) + coalesce(s, 0) AS score,
           row_number() OVER (PARTITION BY f.doc_id ORDER BY round(log10(c.prior) + coalesce(s, 0), 6) DESC, c.label) AS r
    FROM fed f CROSS JOIN classes c LEFT JOIN fed_terms t ON t.doc_id = f.doc_id AND t.label = c.label
),
fed_margins AS (
    SELECT a.doc_id, a.given, a.label AS predicted, round(a.score - b.score, 6) AS margin
    FROM fed_ranked a LEFT JOIN fed_ranked b ON b.doc_id = a.doc_id AND b.r = 2 WHERE a.r = 1
),
known AS (SELECT margin, predicted = given AS ok FROM fed_margins WHERE given IN (SELECT label FROM classes) AND margin IS NOT NULL),
enough AS (
    SELECT margin, sum(count(*) FILTER (WHERE ok)) OVER w AS k, sum(count(*)) OVER w AS n
    FROM known GROUP BY margin WINDOW w AS (ORDER BY margin DESC)
)
SELECT doc_id, predicted, margin,
       coalesce(margin >= (SELECT min(margin) FROM enough WHERE 100 * k >= 99 * n), false) AS automatic
FROM fed_margins WHERE given IS NULL
