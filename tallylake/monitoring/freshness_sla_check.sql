-- uses: checked_headers, revenue_lines, unpaid_items
WITH latest (table_name, sla_minutes, latest_time) AS (
  SELECT 'transactions_bronze', 5, max(ingested_at) FROM transactions_bronze
  UNION ALL SELECT 'silver_transactions', 20, max(ingested_at) FROM checked_headers WHERE accepted
  UNION ALL SELECT 'gold_revenue_by_product', 35, max(_updated_at) FROM revenue_lines
  UNION ALL SELECT 'gold_ar_aging', 35, max(updated_at) FROM unpaid_items WHERE ledger = 'AR'
), lags AS (
  SELECT *, epoch_us(TIMESTAMP '2025-06-30 12:00:00') - epoch_us(latest_time) AS micros FROM latest
)
SELECT table_name, sla_minutes, latest_time,
       coalesce((micros // 600000) * 0.01, -1)::DECIMAL(18, 1) AS lag_minutes,
       CASE WHEN micros IS NULL THEN 'NO_DATA' WHEN micros <= sla_minutes * 6e7 THEN 'OK'
            ELSE 'SLA_BREACH' END AS status,
       bool_and(status = 'OK') OVER () AS all_ok
FROM lags
