"""Column expressions for extracting URL components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string."""
    return translate(_extract_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or an empty string."""
    return _extract_part(url, 2)


def extract_query(url: Column) -> Column:
    """Return the query string (after the path's ``?``, up to ``#``), or an empty string."""
    return _extract_part(url, 3)


def _extract_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))
