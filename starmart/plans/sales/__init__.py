"""Time-based and order-level sales analysis: trends, drill-downs and rankings."""
