"""Replace PII with realistic surrogates using only DataFrame operations."""
