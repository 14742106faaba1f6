SELECT label FROM doc_counts
