-- uses: posted_lines
WITH taxed AS (
  SELECT *, coalesce(amount_vnd, round(amount::DECIMAL(38, 2) * coalesce(exchange_rate, 1), 2), 0)
              AS tax
  FROM posted_lines
  WHERE account_id IN ('3331', '1331')
)
SELECT company_code, posting_month,
       sum(if(account_id = '3331', -direction * tax, 0)) AS output_vat_vnd,
       sum(if(account_id = '1331', direction * tax, 0)) AS input_vat_vnd,
       output_vat_vnd - input_vat_vnd AS payable_vnd,
       count(DISTINCT txn_id) AS num_documents
FROM taxed
GROUP BY company_code, posting_month
