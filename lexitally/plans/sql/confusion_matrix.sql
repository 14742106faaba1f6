SELECT actual, predicted, count(*)::BIGINT AS docs FROM predictions GROUP BY 1, 2
