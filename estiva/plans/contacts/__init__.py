"""Build current-state, history and reconciliation tables from the contact sync log."""
