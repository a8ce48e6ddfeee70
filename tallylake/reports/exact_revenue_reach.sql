-- The counts that approx_revenue_reach estimates.
-- uses: revenue_lines
SELECT coalesce(l.product_line, 'ALL') AS product_line,
       coalesce(l.posting_month, 'ALL') AS posting_month, count(*) AS num_line_items,
       count(DISTINCT customer_id) AS customers, count(DISTINCT txn_id) AS documents
FROM revenue_lines l
WHERE l.posting_month IS NOT NULL
GROUP BY CUBE (l.product_line, l.posting_month)
HAVING count(*) > 0
