SELECT doc_id, label, text, timezone('UTC', event_time) AS event_time, timezone('UTC', received_at) AS received_at, versions FROM (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS versions,
           row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, text ASC NULLS FIRST) AS r
    FROM doc_feed
) WHERE r = 1
