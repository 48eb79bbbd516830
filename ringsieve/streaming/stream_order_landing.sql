-- Per load date, the orders landed and quarantined once all have arrived.
-- uses: all_orders
SELECT dt, count(*) FILTER (has_device) AS landed_cnt, count(*) FILTER (NOT has_device) AS quarantined_cnt,
    count(*) FILTER (has_device AND create_time < dt) AS late_cnt,
    coalesce(sum(total_price) FILTER (has_device), 0)::DECIMAL(18, 2) AS landed_amount
FROM all_orders
GROUP BY dt
