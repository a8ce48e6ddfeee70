-- uses: posted_lines
WITH RECURSIVE links AS (
  SELECT txn_id, assignment, amount FROM posted_lines
  WHERE account_id = '131' AND debit_credit = 'C' AND doc_type = 'DZ' AND assignment <> ''
), reached AS (
  SELECT txn_id, txn_id AS other FROM links
  UNION
  SELECT r.txn_id, b.txn_id
  FROM reached r JOIN links a ON a.txn_id = r.other JOIN links b ON b.assignment = a.assignment
), members AS (
  SELECT txn_id, min(other) AS group_id FROM reached GROUP BY txn_id
), totals AS (
  SELECT group_id, count(DISTINCT txn_id) AS group_receipts,
         count(DISTINCT assignment) AS group_invoices, coalesce(sum(amount), 0) AS group_amount
  FROM links JOIN members USING (txn_id)
  GROUP BY group_id
)
SELECT * FROM members JOIN totals USING (group_id)
