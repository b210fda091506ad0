"""Data quality checks, violation reporting and quarantining of invalid claims."""
