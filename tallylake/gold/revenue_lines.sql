-- The lines that count as revenue.
-- uses: mart_lines
SELECT *, left(account_id, 4) AS product_line
FROM mart_lines
WHERE NOT header_deleted AND starts_with(account_id, '511') AND debit_credit = 'C' AND value > 0
