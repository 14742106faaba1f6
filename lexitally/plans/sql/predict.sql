SELECT doc_id, actual, predicted, score FROM predictions
