"""Data quality checks for the star schema's data dictionary rules, which are not enforced elsewhere."""
