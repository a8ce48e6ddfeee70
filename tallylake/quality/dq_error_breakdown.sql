-- uses: checked_messages
SELECT _source_table AS source_table, _error_type AS error_type, count(*) AS error_count,
       100 * error_count / sum(error_count) OVER (PARTITION BY source_table) AS share_pct,
       (row_number() OVER (PARTITION BY source_table ORDER BY error_count DESC, error_type))::INT
         AS error_rank
FROM checked_messages
WHERE NOT accepted
GROUP BY 1, 2
