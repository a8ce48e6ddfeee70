-- uses: current_items
SELECT ledger, item_id,
       (row_number() OVER (PARTITION BY ledger ORDER BY due_date NULLS LAST, item_id))::INT
         AS item_rank,
       partner_id, invoice_no, due_date, amount, paid_amount, currency
FROM current_items
WHERE status IN ('OPEN', 'PARTIAL')
QUALIFY item_rank <= 500
