-- uses: bronze_rows
SELECT table_name, topic, kafka_partition, lag(kafka_offset) OVER w + 1 AS first_missing,
       kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count,
       lag(kafka_timestamp) OVER w AS before_time, kafka_timestamp AS after_time
FROM bronze_rows
WINDOW w AS (PARTITION BY table_name, topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
