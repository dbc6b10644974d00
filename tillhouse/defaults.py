"""Default settings shared by jobs and reports."""

from datetime import date

# Default reporting date for the built-in queries.
AS_OF = date(2025, 6, 30)

# Lengths of the calendar dimension and of the date spine for daily reports.
CALENDAR_DAYS = 5000
TRADING_DAYS = 1825

# Catalog schemas, one per layer of the warehouse.
RAW_SCHEMA = "raw_data"
STAGING_SCHEMA = "staging"
MART_SCHEMA = "dwh"
CONFORMED_SCHEMA = "conformed"
SNAPSHOT_SCHEMA = "snapshots"
AUDIT_SCHEMA = "audit"
LIVE_SCHEMA = "live"
REPORT_SCHEMA = "reports"
