-- uses: current(headers), quotes
WITH market AS (
  SELECT currency, TRY_CAST(fetched_at AS TIMESTAMP) AT TIME ZONE 'UTC' AS quoted_at,
         arg_max(rate_vnd, arrival) AS market_rate
  FROM quotes
  WHERE rate_vnd > 0 AND quoted_at IS NOT NULL
  GROUP BY ALL
)
SELECT txn_id, h.currency, entry_date, exchange_rate AS booked_rate, market_rate, quoted_at,
       100 * (booked_rate - market_rate) / market_rate AS deviation_pct
FROM current_headers h
ASOF LEFT JOIN market m ON m.currency = h.currency AND h.entry_date >= m.quoted_at
WHERE h.currency IN ('USD', 'EUR', 'JPY', 'SGD')
