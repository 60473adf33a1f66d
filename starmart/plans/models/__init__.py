"""Predictive models for the metrics in the wide tables.

Each model is trained only on data available at its cutoff date, stored as regular tables for later
scoring, and evaluated against post-cutoff actuals. The results are stored in a `<job>_quality` table.
"""
