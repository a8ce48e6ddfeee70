-- uses: silver_general_ledger
SELECT gl_id, account_id, debit_credit, coalesce(amount_vnd, amount) AS value_vnd,
       quantile_disc(value_vnd, 0.5) OVER w AS median_vnd, count(*) OVER w AS group_lines,
       value_vnd / median_vnd AS times_median
FROM silver_general_ledger
WHERE NOT _is_deleted AND account_id IS NOT NULL AND value_vnd > 0
WINDOW w AS (PARTITION BY account_id, debit_credit)
QUALIFY value_vnd > 10 * median_vnd::DECIMAL(38, 2)
