-- uses: aging_totals, silver_customers
SELECT a.customer_id, customer_name, customer_type, a.sales_channel, sales_region, province,
       aging_bucket, invoice_month, num_invoices, total_outstanding_vnd, total_invoiced_vnd,
       total_paid_vnd, avg_overdue_days, max_overdue_days,
       credit_limit::DECIMAL(38, 0) AS credit_limit, paid_pct AS collection_rate_pct
FROM aging_totals a
LEFT JOIN silver_customers c ON c.customer_id = a.customer_id AND NOT c._is_deleted
WHERE ledger = 'AR'
