-- Every budget message with its typed fields.
-- uses: decoded(feed_bronze)
SELECT * EXCLUDE (r),
       r ->> 'budget_id' AS budget_id,
       TRY_CAST(r ->> 'fiscal_year' AS INT) AS fiscal_year,
       TRY_CAST(r ->> 'month' AS INT) AS month,
       r ->> 'cost_center' AS cost_center,
       r ->> 'department' AS department,
       r ->> 'account_code' AS account_code,
       r ->> 'account_name' AS account_name,
       r ->> 'product_group' AS product_group,
       TRY_CAST(r ->> 'budget_amount' AS DECIMAL(18, 2)) AS budget_amount,
       r ->> 'currency' AS currency,
       r ->> 'approved_by' AS approved_by,
       r ->> 'status' AS status,
       r ->> 'updated_date' AS updated_date,
       budget_id IS NOT NULL AS accepted
FROM decoded_feed_bronze
WHERE topic = 'erp.budget_plan'
