"""Warehouse models: the staging views that feed the star schema, and the five analytics marts."""
