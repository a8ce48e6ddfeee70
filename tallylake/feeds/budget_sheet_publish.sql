-- uses: budget_sheet_clean
WITH changed AS (
  SELECT sheet_id, polled_at, list((budget_id, budget_amount, status) ORDER BY row_no) AS content
  FROM budget_sheet_clean
  GROUP BY sheet_id, polled_at
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sheet_id ORDER BY polled_at)
)
SELECT * RENAME (budget_id AS message_key), 1 AS version
FROM budget_sheet_clean SEMI JOIN changed USING (sheet_id, polled_at)
