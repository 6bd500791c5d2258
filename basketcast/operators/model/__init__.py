"""Training, scoring and validation of reorder probability models."""
