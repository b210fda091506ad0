"""Change data capture (CDC): update stored claims, totals and status history from the change log."""
