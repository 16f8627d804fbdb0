"""Market, price and freight metrics for dashboards and reports."""
