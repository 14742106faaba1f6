, cur AS (
    SELECT * FROM doc_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, text ASC NULLS FIRST) = 1
),
lab AS (SELECT doc_id, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label, text FROM cur WHERE label IS NOT NULL),
fd AS (SELECT label, count(*)::BIGINT AS n_docs FROM lab GROUP BY 1),
ft AS (
    SELECT label, term, count(*)::BIGINT AS n FROM (
        SELECT label, unnest(regexp_extract_all(coalesce(text, ''), '[/a-zA-Z]+')) AS term FROM lab
    ) WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
)
SELECT ft.label, ft.term, ft.n, fd.n_docs FROM ft JOIN fd USING (label)
