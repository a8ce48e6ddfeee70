-- uses: current(lines)
SELECT account_id, cost_center, count(*) AS line_count,
       sum(if(debit_credit = 'D', coalesce(amount_vnd, amount, 0), 0)) AS debit_vnd,
       sum(if(debit_credit = 'C', coalesce(amount_vnd, amount, 0), 0)) AS credit_vnd
FROM current_lines
GROUP BY ALL
