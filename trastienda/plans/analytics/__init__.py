"""Analytics on the stored tables beyond the standard reports: sales, products, customers and reconciliation."""
