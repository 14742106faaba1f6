SELECT label || '@' || term AS record_key, n::INTEGER AS value
FROM term_counts WHERE NOT contains(label, '@') AND NOT contains(label, '/')
