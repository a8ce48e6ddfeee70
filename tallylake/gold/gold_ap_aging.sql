-- uses: aging_totals, silver_vendors
SELECT a.vendor_id, vendor_name, vendor_type, country, aging_bucket, invoice_month, num_invoices,
       total_outstanding_vnd, total_invoiced_vnd, total_paid_vnd, avg_overdue_days,
       max_overdue_days, paid_pct AS payment_rate_pct
FROM aging_totals a
LEFT JOIN silver_vendors v ON v.vendor_id = a.vendor_id AND NOT v._is_deleted
WHERE ledger = 'AP'
