-- When each device orders and how its orders are spaced.
-- uses: device_orders
WITH hours AS (
    SELECT device_id, count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS share
    FROM device_orders WHERE create_time IS NOT NULL
    GROUP BY device_id, hour(create_time)
), spaced AS (
    SELECT *, nullif(epoch_us(create_time) - lag(epoch_us(create_time)) OVER in_order, 0) / 1e6 AS gap
    FROM device_orders
    WINDOW in_order AS (PARTITION BY device_id ORDER BY create_time)
)
SELECT device_id,
    count(*) AS detail_order_cnt,
    count(*) FILTER (hour(create_time) <= 6) / count(*) AS detail_night_order_ratio,
    count(*) FILTER (hour(create_time) BETWEEN 7 AND 11) / count(*) AS detail_morning_ratio,
    count(*) FILTER (hour(create_time) BETWEEN 12 AND 17) / count(*) AS detail_afternoon_ratio,
    count(*) FILTER (hour(create_time) >= 18) / count(*) AS detail_evening_ratio,
    count(*) FILTER (isodow(create_time) >= 6) / count(*) AS detail_weekend_order_ratio,
    count(DISTINCT hour(create_time)) AS detail_active_hours,
    (SELECT coalesce(sum(share * ln(1 / share)), 0) FROM hours h WHERE h.device_id = s.device_id)
        AS detail_hour_entropy,
    avg(gap) AS detail_order_interval_mean_sec,
    stddev_samp(gap) AS detail_order_interval_std_sec,
    min(gap) AS detail_order_interval_min_sec,
    median(gap) AS detail_order_interval_median_sec,
    stddev_samp(gap) / avg(gap) AS detail_order_interval_cv
FROM spaced s
GROUP BY device_id
