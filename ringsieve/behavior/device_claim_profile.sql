-- The claims of the last 30 days per device that ordered under their key.
-- uses: all_orders
WITH claims AS (
    SELECT DISTINCT * FROM compensations
    WHERE dt = (SELECT max(dt) FROM compensations) AND create_time::DATE BETWEEN DATE '2026-07-28' AND DATE '2026-08-26'
), owned AS (
    SELECT device_id, order_key, compensation_status AS status,
        (epoch_us(create_time) - epoch_us(order_time)) / 1e6 AS delay,
        CASE WHEN status = 'pay_success' THEN total_amount END AS payout
    FROM claims
    JOIN (SELECT device_id, order_key, min(create_time) AS order_time FROM all_orders WHERE has_device GROUP BY ALL)
        ON order_key = order_no
)
SELECT device_id, count(*) AS claim_cnt, count(DISTINCT order_key) AS claimed_order_cnt,
    count(*) FILTER (status = 'pay_success') AS paid_cnt,
    count(*) FILTER (status = 'auditing') AS pending_cnt,
    count(*) FILTER (status = 'rejected') AS rejected_cnt,
    rejected_cnt / claim_cnt AS reject_rate,
    min(delay) AS min_delay_sec, avg(delay) AS avg_delay_sec,
    coalesce(sum(payout), 0)::DECIMAL(18, 2) AS amount_sum, max(payout) AS amount_max,
    avg(payout) AS amount_avg, stddev_samp(payout) AS amount_std,
    quantile_cont(payout::DOUBLE, 0.5) AS amount_median, quantile_cont(payout::DOUBLE, 0.9) AS amount_p90,
    count(*) FILTER (payout > 500) AS large_cnt
FROM owned
GROUP BY device_id
