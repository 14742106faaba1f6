, lab AS (SELECT doc_id, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label, coalesce(text, '') AS text
          FROM current_feed WHERE label IS NOT NULL),
ltf AS (
    SELECT doc_id, term, count(*) AS tf FROM (
        SELECT doc_id, unnest(regexp_extract_all(text, '[/a-zA-Z]+')) AS term FROM lab
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
),
ls AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM ltf f CROSS JOIN stored_classes c LEFT JOIN stored_term_counts tc ON tc.label = c.label AND tc.term = f.term
    GROUP BY 1, 2
),
lsc AS (
    SELECT l.doc_id, l.label AS actual, c.label, log10(c.prior) + coalesce(ls.s, 0) AS score
    FROM lab l CROSS JOIN stored_classes c LEFT JOIN ls ON ls.doc_id = l.doc_id AND ls.label = c.label
),
lp AS (SELECT * FROM lsc QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1)
SELECT actual AS label, count(*)::BIGINT AS docs, count(*) FILTER (WHERE label = actual)::BIGINT AS correct,
       count(*) FILTER (WHERE label = actual)::DOUBLE / count(*) AS accuracy
FROM lp GROUP BY actual
