-- uses: posted_lines, current_items
WITH assigned AS (
  SELECT l.gl_id, l.amount AS paid, l.posting_date, i.ledger, min(i.item_id) AS item_id
  FROM posted_lines l JOIN current_items i ON i.invoice_no = l.assignment
  WHERE l.amount IS NOT NULL AND CASE i.ledger
    WHEN 'AR' THEN l.account_id = '131' AND l.debit_credit = 'C' AND l.doc_type = 'DZ'
               AND l.customer_id = i.partner_id
    WHEN 'AP' THEN l.account_id = '331' AND l.debit_credit = 'D' AND l.doc_type = 'KZ'
               AND l.vendor_id = i.partner_id END
  GROUP BY ALL
)
SELECT ledger, item_id, invoice_no, count(gl_id) AS payments,
       coalesce(sum(paid), 0) AS settled_amount, amount - settled_amount AS remaining_amount,
       if(payments = 0, 'OPEN', if(remaining_amount <= 0, 'PAID', 'PARTIAL')) AS new_status,
       if(new_status = 'PAID', max(posting_date), NULL) AS cleared_date
FROM current_items LEFT JOIN assigned USING (ledger, item_id)
GROUP BY ledger, item_id, invoice_no, amount
