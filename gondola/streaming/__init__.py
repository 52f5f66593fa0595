"""Structured Streaming loads that add each (date, product) to a store exactly once."""
