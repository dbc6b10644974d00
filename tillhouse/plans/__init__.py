"""Batch jobs that write to the warehouse: loads, builds, snapshots, incremental merges and corrections."""
