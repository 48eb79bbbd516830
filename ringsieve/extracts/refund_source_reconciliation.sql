-- Orders and money per month and combination of what the four refund records say.
-- uses: order_money
SELECT date_trunc('month', dt)::DATE AS load_month,
    refund_apply_time IS NOT NULL AS has_request,
    refunded AS has_refund_status,
    CASE WHEN o.ledger_refund <> 0 THEN 'refund' WHEN o.ledger_refund = 0 THEN 'no_refund' ELSE 'absent' END
        AS ledger_state,
    CASE WHEN o.settlement_refund <> 0 THEN 'refund' WHEN o.settlement_refund = 0 THEN 'no_refund' ELSE 'absent'
    END AS settlement_state,
    count(*) AS order_cnt,
    coalesce(sum(o.ledger_charge), 0)::DECIMAL(18, 2) AS ledger_charge,
    coalesce(sum(abs(o.ledger_refund)), 0)::DECIMAL(18, 2) AS ledger_refund,
    coalesce(sum(o.settlement_income), 0)::DECIMAL(18, 2) AS settlement_income,
    coalesce(sum(abs(o.settlement_refund)), 0)::DECIMAL(18, 2) AS settlement_refund
FROM order_money o
GROUP BY ALL
