"""Gang detection: group devices by shared identities, routes or behaviour, and track the groups across periods."""
