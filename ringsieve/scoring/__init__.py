"""Device risk scoring: derives rule hits, labels, model votes and risk tiers from device profiles."""
