-- uses: silver_receivables
SELECT customer_id, count(*) AS paid_invoices,
       avg(cleared_date - invoice_date) AS mean_days_to_pay,
       median(cleared_date - due_date) AS median_days_late,
       max(cleared_date - due_date)::INT AS max_days_late,
       100 * count(*) FILTER (cleared_date <= due_date) / count(*) AS on_time_pct
FROM silver_receivables
WHERE NOT _is_deleted AND status = 'PAID'
  AND invoice_date IS NOT NULL AND due_date IS NOT NULL AND cleared_date IS NOT NULL
GROUP BY customer_id
