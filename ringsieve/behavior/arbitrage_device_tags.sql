-- Arbitrage, price-level and automation signals per device, and the tags that they earn.
-- uses: refund_arbitrage, amount_band_clusters, automation_signals
SELECT *,
    arb_fast_full_cnt >= 2 OR (arb_full_refund_ratio >= 0.5 AND arb_has_refund >= 5) AS tag_arbitrage,
    band_strong_order_cnt >= 3 AS tag_amount_band,
    auto_pay_le3sec_cnt >= 3 AS tag_auto_pay
FROM refund_arbitrage JOIN amount_band_clusters USING (device_id) JOIN automation_signals USING (device_id)
