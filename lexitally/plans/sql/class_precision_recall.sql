, labels AS (SELECT actual AS label FROM predictions UNION SELECT predicted FROM predictions),
pr AS (
    SELECT l.label,
           count(*) FILTER (WHERE p.actual = l.label AND p.predicted = l.label)::BIGINT AS tp,
           count(*) FILTER (WHERE p.actual = l.label)::BIGINT AS n_actual,
           count(*) FILTER (WHERE p.predicted = l.label)::BIGINT AS n_predicted
    FROM labels l CROSS JOIN predictions p GROUP BY l.label
)
SELECT label, tp, n_actual, n_predicted,
       tp::DOUBLE / nullif(n_predicted, 0) AS precision,
       tp::DOUBLE / nullif(n_actual, 0) AS recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM pr
