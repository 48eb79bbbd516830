-- The profile with its rates and rule flags.
-- uses: device_profile_export, device_ratio_features, device_rule_flags
SELECT *
FROM device_profile_export JOIN device_ratio_features USING (device_id) JOIN device_rule_flags USING (device_id)
