SELECT split, doc_id, pos::INTEGER AS pos, term FROM kept
