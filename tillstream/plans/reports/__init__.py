"""Revenue reports and dashboards."""
