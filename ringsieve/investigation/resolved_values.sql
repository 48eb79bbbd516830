-- The node that each value typed into a request names.
-- uses: identity_components
WITH guesses AS (
    SELECT typed, unnest(['', 'user::', 'pay::', 'card::', 'mobile::']) AS prefix, unnest(range(5)) AS preference
    FROM (SELECT value_a AS typed FROM lookup_requests UNION SELECT value_b FROM lookup_requests)
)
SELECT typed, identity_components.*
FROM guesses
JOIN identity_components ON node = prefix || regexp_replace(typed, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
QUALIFY preference = min(preference) OVER (PARTITION BY typed)
