-- Every settlement entry with what it adds to its order's income and refund.
SELECT order_no AS order_key, dt,
    CASE WHEN check_type IN ('出票', '支付', '出保', '废票-出票', '退款-支付') THEN coalesce(income, 0) ELSE 0 END AS income,
    CASE WHEN check_type IN (
        '退票', '二退', '退差', '改后退', '退佣金', '废票-退票', '退保', '线下退保', '结算退款', '退款', '退款-退款'
    ) THEN coalesce(expense, 0) ELSE 0 END AS refund
FROM settlements
