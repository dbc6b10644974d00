"""Text cleaning and the word pattern shared by all operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )
