SELECT doc_id, label, score FROM scores
