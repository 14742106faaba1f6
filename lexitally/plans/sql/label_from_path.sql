SELECT split, doc_id, label, file_name, content FROM docs
