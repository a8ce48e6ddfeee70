-- uses: checked_messages
WITH fates AS (
  SELECT q._source_table, q._error_type,
         count(*) FILTER (NOT later._is_deleted) > 0 AS is_corrected,
         count(*) FILTER (later._is_deleted) > 0 AS has_delete,
         arg_min_null(later._cdc_ts_ms - q._cdc_ts_ms, later.seq) FILTER (NOT later._is_deleted)
           AS millis
  FROM checked_messages q
  LEFT JOIN (FROM checked_messages WHERE accepted) later
    ON later._source_table = q._source_table AND later.record_key = q.record_key
   AND later.seq > q.seq
  WHERE NOT q.accepted
  GROUP BY q._source_table, q._error_type, q.seq
)
SELECT _source_table AS source_table, _error_type AS error_type, count(*) AS quarantined,
       count(*) FILTER (is_corrected) AS corrected,
       count(*) FILTER (NOT is_corrected AND has_delete) AS deleted,
       quarantined - corrected - deleted AS unresolved,
       avg(millis) / 3600000 AS mean_hours_to_correct
FROM fates
GROUP BY 1, 2
