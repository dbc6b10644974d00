"""Data sources: raw table schemas and readers, order file parsing and synthetic data generation."""
