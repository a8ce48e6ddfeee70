-- uses: receivables
WITH month_ends AS (
  SELECT last_day(first_day) AS month_end
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS t(first_day)
), states AS (
  SELECT *, month_end - due_date AS days
  FROM receivables JOIN month_ends ON epoch_ms(_cdc_ts_ms)::DATE <= month_end
  WHERE ar_id IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY ar_id, month_end)
)
SELECT month_end, currency,
       CASE WHEN days <= 0 THEN 'CURRENT' WHEN days <= 30 THEN '1_30_DAYS'
            WHEN days <= 60 THEN '31_60_DAYS' WHEN days <= 90 THEN '61_90_DAYS'
            ELSE 'OVER_90_DAYS' END AS aging_bucket,
       count(*) AS num_invoices, count(DISTINCT customer_id) AS num_customers,
       sum(states.outstanding_amount) AS outstanding_amount
FROM states
WHERE NOT _is_deleted AND status IS DISTINCT FROM 'PAID' AND states.outstanding_amount > 0
GROUP BY 1, 2, 3
