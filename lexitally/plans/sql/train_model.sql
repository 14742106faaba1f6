SELECT c.label, c.n_docs, t.n_tokens, (SELECT count(*) FROM term_counts tc WHERE tc.label = c.label)::BIGINT AS n_terms
FROM doc_counts c JOIN token_totals t USING (label)
