-- uses: unpaid_items, silver_customers
WITH running AS (
  SELECT i.customer_id, ar_id, due_date, outstanding_vnd, credit_limit,
         sum(outstanding_vnd) OVER w AS so_far, row_number() OVER w AS place
  FROM unpaid_items i
  LEFT JOIN silver_customers c ON c.customer_id = i.customer_id AND NOT c._is_deleted
  WHERE ledger = 'AR' AND outstanding_vnd > 0
  WINDOW w AS (PARTITION BY i.customer_id ORDER BY invoice_date NULLS LAST, ar_id)
)
SELECT customer_id, count(*) AS open_invoices, sum(outstanding_vnd) AS exposure_vnd,
       sum(if(due_date < DATE '2025-06-30', outstanding_vnd, 0)) AS overdue_vnd, credit_limit,
       100 * exposure_vnd / nullif(credit_limit, 0) AS utilization_pct,
       arg_min(ar_id, place) FILTER (so_far > credit_limit) AS breach_ar_id
FROM running
GROUP BY customer_id, credit_limit
