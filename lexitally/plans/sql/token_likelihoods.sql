SELECT f.doc_id, c.label, f.term, f.tf, tc.n IS NOT NULL AS seen,
       log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens) AS log_likelihood
FROM test_tf f
CROSS JOIN classes c
LEFT JOIN term_counts tc ON tc.label = c.label AND tc.term = f.term
