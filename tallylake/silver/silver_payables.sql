-- uses: kept(checked_payables)
SELECT ap_id, txn_id, vendor_id, invoice_no, invoice_date, due_date, amount, currency,
       amount_vnd, paid_amount, overdue_days, status, purchase_order, vendor_type, plant,
       cleared_date, created_at, updated_at, outstanding_amount, outstanding_vnd, aging_bucket,
       invoice_month, _cdc_op, _cdc_ts_ms, _is_deleted
FROM kept_checked_payables
