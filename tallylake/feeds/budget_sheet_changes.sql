-- uses: budget_sheet_clean
WITH states AS (
  SELECT sheet_id, polled_at, budget_id, arg_max(budget_amount, row_no) AS amount,
         arg_max(status, row_no) AS state,
         dense_rank() OVER (PARTITION BY sheet_id ORDER BY polled_at) AS poll_no
  FROM budget_sheet_clean
  GROUP BY sheet_id, polled_at, budget_id
), compared AS (
  SELECT sheet_id, poll_no, budget_id, o.amount AS old_amount, n.amount AS new_amount,
         o.state AS old_status, n.state AS new_status
  FROM states n
  FULL JOIN (SELECT * REPLACE (poll_no + 1 AS poll_no) FROM states) o
    USING (sheet_id, poll_no, budget_id)
)
SELECT sheet_id, polled_at, budget_id,
       if(old_amount IS NULL, 'ADDED', if(new_amount IS NULL, 'REMOVED', 'CHANGED')) AS change_type,
       old_amount, new_amount, old_status, new_status
FROM compared
JOIN (SELECT DISTINCT sheet_id, poll_no, polled_at FROM states) USING (sheet_id, poll_no)
WHERE old_amount IS DISTINCT FROM new_amount OR old_status IS DISTINCT FROM new_status
