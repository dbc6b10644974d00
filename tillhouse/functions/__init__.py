"""Column expressions for monetary arithmetic, time-zone-independent dates and retail business rules."""
