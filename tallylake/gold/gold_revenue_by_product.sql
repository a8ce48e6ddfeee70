-- uses: revenue_lines
SELECT product_line,
       CASE product_line WHEN '5111' THEN 'Fresh milk' WHEN '5112' THEN 'Condensed milk'
                         WHEN '5113' THEN 'Milk powder' WHEN '5114' THEN 'Yogurt'
                         WHEN '5115' THEN 'Ice cream and juice' ELSE 'Other' END AS product_name,
       company_code, cost_center, fiscal_year, fiscal_period, posting_month,
       round(sum(value), 0) AS revenue_vnd,
       count(*) AS num_line_items,
       count(DISTINCT txn_id) AS num_transactions,
       round(((sum(value) * 100)::HUGEINT // count(*))::DECIMAL(36, 0) * 0.01, 0)
         AS avg_revenue_per_line
FROM revenue_lines
GROUP BY ALL
