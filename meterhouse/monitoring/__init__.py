"""Pipeline and delivery monitoring: run records, control totals, missing days, vendor feed outages and drift."""
