"""Product, customer and market basket analytics."""
