-- The first 50 devices of every community under each of four rankings.
-- uses: device_communities, assessed_devices
WITH devices AS (
    SELECT community, device_id, count(*) OVER (PARTITION BY community) AS device_cnt,
        flight_distinct_pay_tool_cnt AS pay_tool_cnt, flight_comp_total_amount AS comp_amount,
        flight_refund_amount AS refund_amount, flight_total_order_cnt AS order_cnt, rule_hit_cnt
    FROM device_communities JOIN assessed_devices USING (device_id)
), sortable AS (
    SELECT *, unnest(['pay_tool', 'comp', 'refund', 'order']) AS sort_key,
        unnest([pay_tool_cnt, comp_amount, refund_amount, order_cnt]) AS sorted_by
    FROM devices
)
SELECT community, sort_key,
    row_number() OVER (PARTITION BY community, sort_key ORDER BY sorted_by DESC NULLS LAST, device_id)::INT
        AS device_rank,
    device_id, device_cnt, pay_tool_cnt, comp_amount, refund_amount, order_cnt, rule_hit_cnt
FROM sortable
QUALIFY device_rank <= 50
