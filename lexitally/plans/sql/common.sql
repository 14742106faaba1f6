-- Documents of the tree and their kept tokens, stated independently of the Spark code.
-- A blob cast to text escapes every non-printable byte as \xHH; replacing the escapes by spaces
-- leaves exactly the ASCII characters, which is all the token pattern can match.
WITH files AS (
    SELECT path, modification_time, length, content,
           regexp_extract(path, '^(.*/corpora/wire)/', 1) AS root
    FROM corpus_files
),
parts AS (
    SELECT *, string_split(substr(path, length(root) + 2), '/') AS p FROM files WHERE root <> ''
),
docs AS (
    SELECT p[1] AS split, p[2] || '/' || p[3] AS doc_id, p[2] AS label, p[3] AS file_name,
           content, length, modification_time,
           regexp_replace(CAST(content AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g') AS ascii_text
    FROM parts
    WHERE len(p) = 3 AND p[1] IN ('train', 'test') AND p[2] <> '' AND p[3] <> ''
      AND NOT starts_with(p[3], '_') AND NOT starts_with(p[3], '.')
),
raw_tokens AS (
    SELECT split, doc_id, label, t.pos - 1 AS pos, t.term
    FROM docs, unnest(regexp_extract_all(ascii_text, '[/a-zA-Z]+')) WITH ORDINALITY AS t(term, pos)
),
kept AS (
    SELECT * FROM raw_tokens
    WHERE term NOT IN ('A', 'a', 'the', 'an', 'in', 'on', 'and', 'The', 'As', 'as', 'AND')
),
term_counts AS (
    SELECT label, term, count(*)::BIGINT AS n FROM kept WHERE split = 'train' GROUP BY 1, 2
),
doc_counts AS (
    SELECT label, count(*)::BIGINT AS n_docs FROM docs WHERE split = 'train' GROUP BY 1
),
token_totals AS (
    SELECT label, sum(n)::BIGINT AS n_tokens FROM term_counts GROUP BY 1
),
classes AS (
    SELECT c.label, c.n_docs::DOUBLE / sum(c.n_docs) OVER () AS prior, t.n_tokens
    FROM doc_counts c LEFT JOIN token_totals t USING (label)
),
test_docs AS (
    SELECT doc_id, label AS actual, file_name, content FROM docs WHERE split = 'test'
),
test_tf AS (
    SELECT doc_id, term, count(*)::BIGINT AS tf FROM kept WHERE split = 'test' GROUP BY 1, 2
),
token_scores AS (
    SELECT f.doc_id, c.label, sum(f.tf * log10(coalesce(tc.n, 1)::DOUBLE / c.n_tokens)) AS s
    FROM test_tf f CROSS JOIN classes c
    LEFT JOIN term_counts tc ON tc.label = c.label AND tc.term = f.term
    GROUP BY 1, 2
),
scores AS (
    SELECT d.doc_id, d.actual, c.label, log10(c.prior) + coalesce(ts.s, 0) AS score
    FROM test_docs d CROSS JOIN classes c
    LEFT JOIN token_scores ts ON ts.doc_id = d.doc_id AND ts.label = c.label
),
predictions AS (
    SELECT doc_id, actual, label AS predicted, score FROM scores
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label) = 1
),
stored_doc_counts AS (SELECT record_key AS label, CAST(trim(value) AS BIGINT) AS n_docs FROM model_doc_counts),
stored_token_totals AS (SELECT record_key AS label, value::BIGINT AS n_tokens FROM model_token_counts),
stored_term_counts AS (
    SELECT regexp_extract(record_key, '^(.*)@[^@]*$', 1) AS label,
           regexp_extract(record_key, '@([^@]*)$', 1) AS term, value::BIGINT AS n
    FROM model_term_counts
),
stored_classes AS (
    SELECT d.label, d.n_docs::DOUBLE / sum(d.n_docs) OVER () AS prior, t.n_tokens
    FROM stored_doc_counts d JOIN stored_token_totals t USING (label)
),
current_feed AS (
    SELECT * FROM doc_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, text ASC NULLS FIRST) = 1
)
