-- uses: posted_lines, current(cost_centers)
SELECT fiscal_year,
       CASE grouping(company_code, plant_id, cost_center)
         WHEN 0 THEN 'COST_CENTER' WHEN 1 THEN 'PLANT' WHEN 3 THEN 'COMPANY' ELSE 'GROUP'
       END AS grain,
       company_code, plant_id, cost_center,
       sum(if(account_type = 'REVENUE', -direction * value, 0)) AS revenue_vnd,
       sum(if(account_type = 'EXPENSE', direction * value, 0)) AS expense_vnd,
       revenue_vnd - expense_vnd AS profit_vnd
FROM posted_lines
JOIN chart_of_accounts USING (account_id)
LEFT JOIN current_cost_centers ON cost_center_id = cost_center
WHERE account_type IN ('REVENUE', 'EXPENSE')
GROUP BY fiscal_year, ROLLUP (company_code, plant_id, cost_center)
