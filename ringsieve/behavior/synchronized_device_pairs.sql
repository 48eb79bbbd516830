-- The pairs of devices that repeatedly order from one address within an hour of each other.
-- uses: timed_orders
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS order_cnt FROM timed_orders)
SELECT a.device_id AS device_a, b.device_id AS device_b,
    count(DISTINCT a.order_no) AS matched_a, count(DISTINCT b.order_no) AS matched_b,
    (matched_a + matched_b) / any_value(a.order_cnt + b.order_cnt) AS sync_ratio
FROM counted a JOIN counted b ON a.valid_ip = b.valid_ip AND a.device_id < b.device_id
WHERE abs(epoch_us(a.create_time) - epoch_us(b.create_time)) <= 3600000000
GROUP BY device_a, device_b
HAVING matched_a >= 2 AND matched_b >= 2
