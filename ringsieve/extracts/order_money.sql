-- Every order with its ledger, settlement and compensation totals over all dates.
-- uses: all_orders, paid_claims, settlement_entries
SELECT o.*, ledger_charge, ledger_refund, settlement_income, settlement_refund, compensation,
    coalesce(ledger_refund, settlement_refund) AS refund
FROM all_orders o
LEFT JOIN (
    SELECT orderid,
        sum(CASE WHEN opertype = '扣款' THEN coalesce(amt, 0) ELSE 0 END) AS ledger_charge,
        sum(CASE WHEN opertype = '退款' THEN coalesce(amt, 0) ELSE 0 END) AS ledger_refund
    FROM payments GROUP BY orderid
) ON orderid = user_order_no
LEFT JOIN (
    SELECT order_key, sum(income) AS settlement_income, sum(refund) AS settlement_refund
    FROM settlement_entries GROUP BY order_key
) s ON s.order_key = o.order_key
LEFT JOIN (
    SELECT order_key,
        CASE WHEN count(DISTINCT total_amount) > 1 THEN sum(total_amount) ELSE min(total_amount) END AS compensation
    FROM paid_claims GROUP BY order_key
) c ON c.order_key = o.order_key
