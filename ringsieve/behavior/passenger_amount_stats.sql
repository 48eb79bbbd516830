-- Passengers, order amounts, refunds and compensation per device.
-- uses: order_money, device_orders, keyed_tickets
WITH people AS (
    SELECT device_id, count(DISTINCT card) AS detail_unique_card_cnt, count(DISTINCT mobile) AS detail_unique_mobile_cnt
    FROM device_orders LEFT JOIN keyed_tickets USING (order_key)
    GROUP BY device_id
), amounts AS (
    SELECT device_id,
        avg(coalesce(cards, 0)) AS detail_card_per_order,
        max(coalesce(cards, 0)) AS detail_max_cards_one_order,
        avg(total_price::DOUBLE) AS detail_order_amount_mean,
        max(total_price) AS detail_order_amount_max,
        stddev_samp(total_price::DOUBLE) AS detail_order_amount_std,
        coalesce(sum(refund), 0)::DECIMAL(18, 2) AS detail_refund_amount_sum,
        detail_refund_amount_sum::DOUBLE / nullif(sum(total_price), 0)::DOUBLE AS detail_refund_amount_ratio,
        coalesce(sum(compensation), 0)::DECIMAL(18, 2) AS detail_comp_amount_sum,
        count(*) FILTER (cancelled) AS detail_cancel_order_cnt,
        avg(cancelled::INT) AS detail_cancel_order_ratio,
        count(*) FILTER (refunded) AS detail_refund_status_cnt
    FROM order_money
    LEFT JOIN (SELECT order_key, count(DISTINCT card) AS cards FROM keyed_tickets GROUP BY order_key) USING (order_key)
    WHERE has_device
    GROUP BY device_id
)
SELECT * FROM people JOIN amounts USING (device_id)
