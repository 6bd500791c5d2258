"""User-product, product, user and category features for reorder candidates."""
