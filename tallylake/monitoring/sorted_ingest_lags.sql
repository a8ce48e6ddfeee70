-- The delays whose percentiles approx_ingest_lag estimates, repeated rows included.
-- uses: bronze_rows, decoded(bronze_rows)
SELECT table_name, strftime(b.ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS ingest_month,
       list_sort(list(epoch_us(b.ingested_at) // 1000 - _cdc_ts_ms)) AS lags
FROM bronze_rows b JOIN decoded_bronze_rows USING (table_name, kafka_partition, kafka_offset)
WHERE b.topic IS NULL AND _cdc_ts_ms IS NOT NULL
GROUP BY ALL
