-- The alerts per list entry and day once all orders have arrived.
-- uses: watchlist_matches
SELECT entry_no, create_time::DATE AS order_date, entry_name, count(*) AS order_cnt,
    count(DISTINCT device_id) AS device_cnt, coalesce(sum(order_amount), 0)::DECIMAL(18, 2) AS amount
FROM watchlist_matches
GROUP BY ALL
