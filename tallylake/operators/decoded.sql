-- The distinct messages of a bronze table, each with its JSON record.
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS body
  FROM (SELECT DISTINCT * FROM $1)
), shaped AS (
  SELECT *,
         CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'UNREADABLE'
              WHEN json_type(body, '$.payload') = 'OBJECT' THEN 'WRAPPED'
              ELSE 'FLAT' END AS shape,
         CASE shape WHEN 'WRAPPED' THEN body -> 'payload' WHEN 'FLAT' THEN body END AS r
  FROM parsed
)
SELECT * EXCLUDE (body),
       CASE WHEN r IS NOT NULL THEN coalesce(r ->> '__op', 'c') END AS _cdc_op,
       TRY_CAST(r ->> '__ts_ms' AS BIGINT) AS _cdc_ts_ms,
       _cdc_op = 'd' OR (r ->> '__deleted') IS NOT DISTINCT FROM 'true' AS _is_deleted,
       row_number() OVER (ORDER BY _cdc_ts_ms NULLS FIRST, kafka_offset, kafka_partition) AS seq,
       row_number() OVER (ORDER BY kafka_timestamp, kafka_offset, kafka_partition) AS arrival
FROM shaped
