-- The devices of each period, and those of both.
-- uses: timed_orders
SELECT count(*) FILTER (earlier) AS prev_device_cnt, count(*) FILTER (later) AS cur_device_cnt,
    count(*) FILTER (earlier AND later) AS both_device_cnt, both_device_cnt / nullif(prev_device_cnt, 0)
        AS survival_rate
FROM (
    SELECT bool_or(period_name = 'prev') AS earlier, bool_or(period_name = 'cur') AS later
    FROM timed_orders GROUP BY device_id
)
