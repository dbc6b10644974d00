"""Bounded, deterministic samples for fitting models that are then applied to the full dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``key`` hashes, or all rows if there are fewer."""
    key_hash = pmod(xxhash64(lit("sample"), key), lit(_HASH_RANGE))
    # Prefilter with a generous oversampling margin to keep the final sort small regardless of the partition count.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
