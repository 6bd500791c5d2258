"""Build one predicted basket per order from per-product reorder scores."""
