SELECT label, n_tokens FROM token_totals
