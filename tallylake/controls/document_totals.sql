-- The current lines of each document, totalled by side.
-- uses: current(lines)
SELECT txn_id, count(*) AS line_count,
       coalesce(sum(amount) FILTER (debit_credit = 'D'), 0) AS debit_total,
       coalesce(sum(amount) FILTER (debit_credit = 'C'), 0) AS credit_total
FROM current_lines
WHERE txn_id IS NOT NULL
GROUP BY txn_id
