SELECT d.doc_id,
       count(k.term)::BIGINT AS tokens,
       count(k.term) FILTER (WHERE k.term NOT IN (SELECT term FROM term_counts))::BIGINT AS unseen,
       unseen::DOUBLE / nullif(tokens, 0) AS unseen_share
FROM test_docs d LEFT JOIN kept k ON k.split = 'test' AND k.doc_id = d.doc_id
GROUP BY d.doc_id
