-- uses: mart_lines
SELECT account_id, company_code, fiscal_year, fiscal_period, posting_month,
       round(sum(debit), 0) AS total_debit_vnd,
       round(sum(credit), 0) AS total_credit_vnd,
       count(*) AS num_line_items,
       round(sum(debit) - sum(credit), 0) AS net_balance_vnd
FROM (
  SELECT *, if(debit_credit = 'D', coalesce(value, 0), 0) AS debit,
            if(debit_credit = 'C', coalesce(value, 0), 0) AS credit
  FROM mart_lines
  WHERE NOT header_deleted
)
GROUP BY ALL
