, f AS (
    SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, doc_id,
           epoch_us(received_at) - epoch_us(event_time) AS lag_us
    FROM doc_feed
)
SELECT hour, count(*)::BIGINT AS messages, count(DISTINCT doc_id)::BIGINT AS distinct_docs,
       (count(*) - count(DISTINCT doc_id))::BIGINT AS redelivered,
       count(*) FILTER (WHERE lag_us > 3600000000)::BIGINT AS late,
       max(floor(lag_us / 1000000))::BIGINT AS max_lag_seconds
FROM f GROUP BY hour
