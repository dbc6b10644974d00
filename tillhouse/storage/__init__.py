"""Storage layer: Parquet-backed warehouse tables and scratch tables for intermediate results."""
