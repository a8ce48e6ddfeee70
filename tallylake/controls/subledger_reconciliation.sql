-- uses: posted_lines, current_items
WITH entries (ledger, partner, unit, booked, unpaid) AS (
  SELECT 'AR', customer_id, currency, direction * amount, NULL
  FROM posted_lines WHERE account_id = '131'
  UNION ALL
  SELECT 'AP', vendor_id, currency, -direction * amount, NULL
  FROM posted_lines WHERE account_id = '331'
  UNION ALL
  SELECT ledger, partner_id, currency, NULL, coalesce(amount, 0) - coalesce(paid_amount, 0)
  FROM current_items
)
SELECT ledger, coalesce(partner, 'UNKNOWN') AS partner_id, coalesce(unit, 'UNKNOWN') AS currency,
       coalesce(sum(booked), 0) AS gl_balance, coalesce(sum(unpaid), 0) AS item_balance,
       gl_balance - item_balance AS difference, difference = 0 AS reconciled
FROM entries
GROUP BY 1, 2, 3
