"""Shipping time metrics and SLA breach reporting."""
