-- The accounts that share an entity with each account of the last 30 days, from the list of all such pairs.
-- uses: all_orders, clean_payment_tools, keyed_tickets
WITH RECURSIVE orders AS (
    SELECT *, regexp_replace(contact_mob, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS contact
    FROM all_orders
    WHERE clean_user IS NOT NULL AND create_time::DATE BETWEEN DATE '2026-07-28' AND DATE '2026-08-26'
), uses (account, kind, entity) AS (
    SELECT clean_user, 'self', clean_user FROM orders
    UNION SELECT clean_user, 'pay', clean_tool FROM orders JOIN clean_payment_tools USING (user_order_no)
    UNION SELECT clean_user, 'ip', valid_ip FROM orders
    UNION SELECT clean_user, 'mobile', contact FROM orders
        WHERE lower(contact) NOT IN ('', 'null', 'nan', 'none', 'n/a', 'na')
    UNION SELECT clean_user, 'card', card FROM orders JOIN keyed_tickets USING (order_key)
), pairs AS (
    SELECT DISTINCT a.account AS one, b.account AS other, kind FROM uses a JOIN uses b USING (kind, entity)
), reach (account, root) AS (
    SELECT one, one FROM pairs GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, root FROM reach JOIN pairs ON one = account WHERE root < other
), members AS (
    SELECT account, min(root) AS component_id FROM reach GROUP BY account
)
SELECT account AS user_id,
    count(*) FILTER (kind = 'pay') AS pay_tool_link_user_cnt,
    count(*) FILTER (kind = 'ip') AS ip_link_user_cnt,
    count(*) FILTER (kind = 'mobile') AS mobile_link_user_cnt,
    count(*) FILTER (kind = 'card') AS card_link_user_cnt,
    component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM members LEFT JOIN pairs ON one = account AND one <> other
GROUP BY account, component_id
