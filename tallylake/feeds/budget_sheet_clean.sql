WITH trimmed AS (
  SELECT sheet_id, polled_at, row_no,
         trim(COLUMNS(* EXCLUDE (sheet_id, polled_at, row_no)), e' \t\r\n')
  FROM budget_sheet
)
SELECT sheet_id, polled_at, row_no, budget_id,
       if(regexp_full_match(fiscal_year, '[0-9]{1,9}'), fiscal_year, '2025')::INT AS fiscal_year,
       if(regexp_full_match(budget_month, '[0-9]{1,9}'), budget_month, '6')::INT AS month,
       coalesce(cost_center, '') AS cost_center, coalesce(department, '') AS department,
       coalesce(account_code, '') AS account_code, coalesce(account_name, '') AS account_name,
       coalesce(product_group, '') AS product_group,
       if(regexp_full_match(digits, '[+-]?[0-9]{1,16}'), digits, '0')::DECIMAL(18, 2)
         AS budget_amount,
       coalesce(currency, 'VND') AS currency, coalesce(approved_by, '') AS approved_by,
       coalesce(status, '') AS status, coalesce(updated_date, '') AS updated_date
FROM (SELECT *, regexp_replace(budget_amount, '[.,]', '', 'g') AS digits FROM trimmed)
WHERE budget_id <> ''
