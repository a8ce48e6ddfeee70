-- uses: headers, lines
WITH header_arrivals AS (
  SELECT txn_id, min(kafka_timestamp) AS header_at
  FROM headers WHERE NOT _is_deleted AND txn_id IS NOT NULL GROUP BY ALL
), line_arrivals AS (
  SELECT txn_id, gl_id, min(kafka_timestamp) AS line_at
  FROM lines WHERE NOT _is_deleted AND txn_id IS NOT NULL AND gl_id IS NOT NULL GROUP BY ALL
)
SELECT txn_id, header_at, count(gl_id) AS lines_seen,
       count(*) FILTER (abs(epoch_us(line_at) - epoch_us(header_at)) <= 300000000) AS lines_on_time,
       CASE WHEN header_at IS NULL THEN 'NO_HEADER' WHEN lines_seen = 0 THEN 'NO_LINES'
            WHEN lines_on_time = lines_seen THEN 'ON_TIME' ELSE 'LATE' END AS state
FROM header_arrivals FULL JOIN line_arrivals USING (txn_id)
GROUP BY txn_id, header_at
