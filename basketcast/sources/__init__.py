"""Readers and writers for input tables, CSV, raw deliveries and incrementally updated tables."""
