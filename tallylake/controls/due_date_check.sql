-- uses: current_items, current(customers), current(vendors)
WITH termed AS (
  SELECT i.*, coalesce(c.payment_terms, v.payment_terms) AS payment_terms
  FROM current_items i
  LEFT JOIN current_customers c ON c.customer_id = i.customer_id
  LEFT JOIN current_vendors v ON v.vendor_id = i.vendor_id
)
SELECT ledger, item_id, partner_id, payment_terms,
       CASE payment_terms WHEN 'IMMEDIATE' THEN 0 WHEN 'NET15' THEN 15 WHEN 'NET45' THEN 45
                          WHEN 'NET60' THEN 60 WHEN 'NET90' THEN 90 ELSE 30 END AS term_days,
       invoice_date + term_days AS expected_due_date, due_date,
       (due_date - expected_due_date)::INT AS days_off
FROM termed
