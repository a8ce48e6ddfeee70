-- Unpaid invoices per partner, age and month. Quotients are cut off one place late, then rounded.
-- uses: unpaid_items
WITH sums AS (
  SELECT ledger, customer_id, vendor_id, sales_channel, aging_bucket, invoice_month,
         count(*) AS num_invoices,
         round(sum(outstanding_vnd), 0) AS total_outstanding_vnd,
         sum(coalesce(amount_vnd, amount)) AS invoiced,
         sum(paid_amount) AS paid,
         round((100 * sum(overdue_days) // count(overdue_days))::DECIMAL(16, 0) * 0.01, 1)
           AS avg_overdue_days,
         max(overdue_days) AS max_overdue_days
  FROM unpaid_items
  GROUP BY ALL
)
SELECT *, round(invoiced, 0) AS total_invoiced_vnd, round(paid, 0) AS total_paid_vnd,
       round(((paid * 10000000)::HUGEINT // nullif((invoiced * 100)::HUGEINT, 0))::DECIMAL(34, 0)
             * 0.001, 2) AS paid_pct
FROM sums
