SELECT DISTINCT term FROM term_counts
