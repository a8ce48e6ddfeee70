-- uses: kept(checked_lines)
SELECT gl_id, txn_id, line_item, account_id, debit_credit, amount, amount_vnd, cost_center, plant,
       customer_id, vendor_id, tax_code, assignment, item_text, profit_center, created_at,
       _updated_at, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS created_month,
       _cdc_op, _cdc_ts_ms, _is_deleted
FROM kept_checked_lines
