"""DataFrame-to-DataFrame operators of the dashboard."""
