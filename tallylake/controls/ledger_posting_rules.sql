-- uses: current(lines)
SELECT gl_id,
       unnest(list_filter([
         CASE WHEN coalesce(debit_credit, '') NOT IN ('D', 'C') THEN 'INVALID_SIDE' END,
         CASE WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT' END,
         CASE WHEN a.is_active = false THEN 'INACTIVE_ACCOUNT' END,
         CASE WHEN allows_cost_center AND cost_center IS NULL THEN 'COST_CENTER_MISSING' END,
         CASE WHEN allows_cost_center = false AND cost_center IS NOT NULL
              THEN 'COST_CENTER_NOT_ALLOWED' END,
         CASE WHEN requires_partner AND coalesce(customer_id, vendor_id) IS NULL
              THEN 'PARTNER_MISSING' END
       ], lambda v: v IS NOT NULL)) AS violation,
       l.account_id
FROM current_lines l LEFT JOIN chart_of_accounts a ON a.account_id = l.account_id
