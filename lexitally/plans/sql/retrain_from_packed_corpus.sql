, packed AS (
    SELECT row_number() OVER () AS id, regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
           regexp_replace(CAST(body AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g') AS ascii_text
    FROM packed_corpus
),
packed_terms AS (
    SELECT label, t.term, count(*) AS n FROM packed, unnest(regexp_extract_all(ascii_text, '[/a-zA-Z]+')) AS t(term)
    WHERE t.term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND') GROUP BY 1, 2
)
SELECT 'documents' AS dataset, label AS record_key, count(*)::BIGINT AS value FROM packed GROUP BY 2
UNION ALL SELECT 'terms', label || '@' || term, n::BIGINT FROM packed_terms
UNION ALL SELECT 'tokens', label, sum(n)::BIGINT FROM packed_terms GROUP BY 2
