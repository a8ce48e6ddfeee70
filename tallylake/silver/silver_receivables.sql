-- uses: kept(checked_receivables)
SELECT ar_id, txn_id, customer_id, invoice_no, invoice_date, due_date, amount, currency,
       amount_vnd, paid_amount, overdue_days, status, payment_method, sales_channel, plant,
       cleared_date, created_at, updated_at, outstanding_amount, outstanding_vnd, aging_bucket,
       invoice_month, _cdc_op, _cdc_ts_ms, _is_deleted
FROM kept_checked_receivables
