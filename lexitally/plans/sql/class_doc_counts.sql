SELECT label, n_docs FROM doc_counts
