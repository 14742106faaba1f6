, links AS (
    SELECT DISTINCT a.doc_id AS u, b.doc_id AS v
    FROM docs a JOIN docs b ON a.content = b.content AND a.length > 0 AND b.length > 0
),
reached AS (
    SELECT * FROM (
        WITH RECURSIVE r(u, v) AS (
            SELECT u, v FROM links UNION SELECT r.u, l.v FROM r JOIN links l ON r.v = l.u
        ) SELECT u, v FROM r
    )
),
grouped AS (
    SELECT d.*, coalesce((SELECT min(v) FROM reached WHERE u = d.doc_id), d.doc_id) AS group_id FROM docs d
)
SELECT split, doc_id, label, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       CASE WHEN CAST('0x' || substr(sha256(group_id), 1, 8) AS BIGINT) % 5 = 0 THEN 'test' ELSE 'train' END AS new_split
FROM grouped
