-- uses: posted_lines
SELECT gl_id, company_code, account_id, posting_date, row_number() OVER w AS entry_no,
       direction * value::DECIMAL(38, 2) AS signed_vnd, sum(signed_vnd) OVER w AS balance_vnd
FROM posted_lines
WINDOW w AS (PARTITION BY company_code, account_id ORDER BY posting_date NULLS FIRST, gl_id)
