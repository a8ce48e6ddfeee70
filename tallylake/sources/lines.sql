-- Every ledger line message with its typed fields.
-- uses: decoded(general_ledger_bronze)
SELECT * EXCLUDE (r),
       TRY_CAST(r ->> 'gl_id' AS BIGINT) AS gl_id,
       r ->> 'txn_id' AS txn_id,
       TRY_CAST(r ->> 'line_item' AS INT) AS line_item,
       r ->> 'account_id' AS account_id,
       r ->> 'debit_credit' AS debit_credit,
       TRY_CAST(r ->> 'amount' AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(r ->> 'amount_vnd' AS DECIMAL(18, 2)) AS amount_vnd,
       r ->> 'cost_center' AS cost_center,
       r ->> 'plant' AS plant,
       r ->> 'customer_id' AS customer_id,
       r ->> 'vendor_id' AS vendor_id,
       r ->> 'tax_code' AS tax_code,
       r ->> 'assignment' AS assignment,
       r ->> 'item_text' AS item_text,
       r ->> 'profit_center' AS profit_center,
       make_timestamptz(TRY_CAST(r ->> 'created_at' AS BIGINT)) AS created_at,
       make_timestamptz(TRY_CAST(r ->> '_updated_at' AS BIGINT)) AS _updated_at,
       gl_id AS record_key
FROM decoded_general_ledger_bronze
