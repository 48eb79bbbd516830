"""Extract device profiles, order detail and event logs from the raw warehouse tables."""
