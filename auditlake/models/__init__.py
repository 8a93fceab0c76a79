"""Jobs that learn from the logs: triage scores, peer groups, forecasts and templates."""
