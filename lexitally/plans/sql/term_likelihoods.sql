SELECT tc.label, tc.term, tc.n::DOUBLE / t.n_tokens AS likelihood
FROM term_counts tc JOIN token_totals t USING (label)
