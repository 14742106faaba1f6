SELECT label, term, n FROM term_counts
