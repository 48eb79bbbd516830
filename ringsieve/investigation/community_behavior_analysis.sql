-- The kinds of abuse of every community, with their evidence and its tags.
-- uses: community_metrics, community_tag_upsert
WITH evidence AS (
    SELECT *,
        flight_distinct_user_id_cnt / device_cnt AS users_per_device,
        flight_uid_distinct_card_num_cnt / device_cnt AS cards_per_device,
        is_multi_account / device_cnt AS multi_account_share,
        flight_scalper_cnt / flight_total_order_cnt AS scalper_share,
        CASE WHEN flight_pay_ok_order_amount > 0 THEN flight_voucher_sum::DOUBLE / flight_pay_ok_order_amount::DOUBLE
        END AS voucher_share,
        list_filter([
            CASE WHEN (round(users_per_device, 9) > 3 OR round(cards_per_device, 9) > 10)
                AND round(multi_account_share, 9) > 0.3 THEN 'identity_pool' END,
            CASE WHEN round(scalper_share, 9) > 0.5 THEN 'scalping' END,
            CASE WHEN round(mean_comp_amount_rate, 9) > if(round(mean_refund_rate, 9) > 0.3, 0.1, 0.3)
                THEN 'compensation_fraud' END,
            CASE WHEN round(voucher_share, 9) > 0.05 THEN 'voucher_abuse' END
        ], lambda label: label IS NOT NULL) AS found
    FROM community_metrics
)
SELECT community, if(found = [], ['unclassified'], found) AS labels,
    users_per_device, cards_per_device, multi_account_share, scalper_share, voucher_share,
    mean_refund_rate, mean_comp_amount_rate,
    CASE WHEN flight_refund_amount <> 0 OR flight_refund_order_cnt = 0 THEN flight_refund_amount END AS refund_amount,
    risk_tags
FROM evidence JOIN community_tag_upsert USING (community)
