SELECT sha256(content) AS content_sha256, count(*)::BIGINT AS copies,
       list_sort(list(doc_id)) AS doc_ids, list_sort(list(DISTINCT label)) AS labels,
       count(DISTINCT label) > 1 AS conflicting
FROM docs WHERE split = 'train' AND length > 0
GROUP BY content HAVING count(*) >= 2
