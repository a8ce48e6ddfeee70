-- uses: unpaid_items
WITH weeks AS (
  SELECT currency, date_trunc('week', greatest(due_date, DATE '2025-06-30'))::DATE AS week_start,
         sum(if(ledger = 'AR', outstanding_amount, 0)) AS inflow,
         sum(if(ledger = 'AP', outstanding_amount, 0)) AS outflow
  FROM unpaid_items
  WHERE outstanding_amount > 0
  GROUP BY ALL
)
SELECT *, inflow - outflow AS net_flow,
       sum(net_flow) OVER (PARTITION BY currency ORDER BY week_start) AS cumulative_net
FROM weeks
