-- uses: checked_messages
SELECT _source_table AS source_table, _error_type AS error_type, _error_column AS error_column,
       (_quarantined_at AT TIME ZONE 'UTC')::DATE AS quarantine_date,
       strftime(_quarantined_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS quarantine_timestamp,
       count(*) AS error_count
FROM checked_messages
WHERE NOT accepted
GROUP BY ALL
