"""Reports on customers, sales, products, baskets and inventory.

Functions that require *current* rows expect input deduplicated to the latest row per ID (``RawSource.current``).
The others count every raw row, as the marts do.
"""
