SELECT label, rank::INTEGER AS rank, term, n, share FROM (
    SELECT tc.label, tc.term, tc.n, tc.n::DOUBLE / t.n_tokens AS share,
           row_number() OVER (PARTITION BY tc.label ORDER BY tc.n DESC, tc.term) AS rank
    FROM term_counts tc JOIN token_totals t USING (label)
) WHERE rank <= 20
