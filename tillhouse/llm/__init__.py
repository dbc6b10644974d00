"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators read only their named input columns and return their own output columns, avoiding column name collisions.
The ``drop_*`` and ``cut_*`` functions apply an operator's results and preserve the input columns.
"""
