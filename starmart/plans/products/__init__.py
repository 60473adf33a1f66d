"""Product analytics: profitability, SKU rationalization and market basket analysis."""
