"""Composite jobs: the dashboard, the portal's screens at scale, loads, replays and SQL access."""
