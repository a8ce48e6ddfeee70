-- uses: posted_lines
WITH months AS (
  SELECT strftime(first_day, '%Y-%m') AS shown
  FROM generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS t(first_day)
)
SELECT company_code, account_id, shown AS posting_month,
       coalesce(sum(direction * value) FILTER (l.posting_month < shown), 0) AS opening_vnd,
       coalesce(sum(value) FILTER (l.posting_month = shown AND direction > 0), 0) AS debit_vnd,
       coalesce(sum(value) FILTER (l.posting_month = shown AND direction < 0), 0) AS credit_vnd,
       opening_vnd + debit_vnd - credit_vnd AS closing_vnd
FROM posted_lines l, months
WHERE posting_date <= DATE '2025-06-30'
GROUP BY company_code, account_id, shown
