SELECT t.doc_id AS test_doc_id, r.doc_id AS train_doc_id,
       t.label = r.label AS same_label, t.file_name = r.file_name AS same_name
FROM docs t JOIN docs r ON t.content = r.content
WHERE t.split = 'test' AND r.split = 'train' AND t.length > 0 AND r.length > 0
