-- uses: checked_messages
SELECT _source_table AS source_table,
       date_trunc('hour', kafka_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, count(*) FILTER (NOT accepted) AS rejected,
       100 * rejected / messages AS error_rate_pct, 20 * rejected > messages AS alert
FROM checked_messages
WHERE _source_table <> 'general_ledger'
GROUP BY 1, 2
