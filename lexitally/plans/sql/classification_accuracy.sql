, maj AS (SELECT label FROM doc_counts ORDER BY n_docs DESC, label LIMIT 1)
SELECT count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE predicted = actual)::BIGINT AS correct,
       correct::DOUBLE / n_test AS accuracy,
       (SELECT label FROM maj) AS majority_label,
       count(*) FILTER (WHERE actual = (SELECT label FROM maj))::BIGINT AS majority_correct,
       majority_correct::DOUBLE / n_test AS majority_accuracy
FROM predictions
