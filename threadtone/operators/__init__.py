"""Transformations that take and return DataFrames and do not manage output locations."""
