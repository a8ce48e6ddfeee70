-- uses: unpaid_items, fx_daily_history
SELECT ledger, item_id, i.currency, outstanding_amount, close_rate AS closing_rate,
       round((10 * (amount_vnd * 100)::HUGEINT * (outstanding_amount * 100)::HUGEINT
              // (amount * 100)::HUGEINT)::DECIMAL(34, 0) * 0.001, 2) AS booked_vnd,
       round(outstanding_amount * close_rate, 2) AS revalued_vnd,
       if(ledger = 'AR', revalued_vnd - booked_vnd, booked_vnd - revalued_vnd) AS gain_vnd
FROM unpaid_items i
LEFT JOIN fx_daily_history h ON h.currency = i.currency AND h.rate_date = DATE '2025-06-30'
WHERE i.currency IN ('USD', 'EUR', 'JPY', 'SGD') AND amount > 0 AND outstanding_amount > 0
