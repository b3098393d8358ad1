"""Plans for retail sales data."""
