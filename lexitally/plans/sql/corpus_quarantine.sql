, entries AS (
    SELECT f.path, f.length, f.content, string_split(substr(f.path, length(f.root) + 2), '/') AS p,
           starts_with(f.path, f.root || '/') AS inside
    FROM files f
),
flags AS (
    SELECT e.path,
           NOT (e.inside AND len(e.p) >= 2 AND e.p[1] IN ('train', 'test')) AS outside_split,
           NOT (e.inside AND len(e.p) = 3 AND e.p[1] IN ('train', 'test')) AS wrong_depth,
           starts_with(e.p[len(e.p)], '_') OR starts_with(e.p[len(e.p)], '.') AS hidden,
           e.length = 0 AS empty,
           try(decode(e.content)) IS NULL AS invalid_utf8,
           (e.inside AND len(e.p) = 3 AND e.p[1] IN ('train', 'test')) AND (contains(e.p[2], '@') OR contains(e.p[2], '/')) AS label_unstorable,
           e.length > 0 AND try(decode(e.content)) IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM (SELECT unnest(regexp_extract_all(regexp_replace(CAST(e.content AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g'), '[/a-zA-Z]+')) AS t)
               WHERE t NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND')
           ) AS no_tokens
    FROM entries e
),
reasons AS (
    SELECT path, list_sort(list_filter([
        CASE WHEN outside_split THEN 'outside_split' END, CASE WHEN wrong_depth THEN 'wrong_depth' END,
        CASE WHEN hidden THEN 'hidden' END, CASE WHEN empty THEN 'empty' END,
        CASE WHEN invalid_utf8 THEN 'invalid_utf8' END, CASE WHEN label_unstorable THEN 'label_unstorable' END,
        CASE WHEN no_tokens THEN 'no_tokens' END], lambda x: x IS NOT NULL)) AS reasons
    FROM flags
)
SELECT path, reasons FROM reasons WHERE len(reasons) > 0
