"""Data quality tests for warehouse tables and audits of the raw layer."""
