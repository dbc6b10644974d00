"""SCD Type 2 history: one row per entity version, valid from its extract until the next extract that changes it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct, when

from tillhouse.operators.joins import HotKeys, skew_join

EXTRACTED_AT = "extracted_at"


@dataclass(frozen=True)
class HistorySpec:
    """An entity's business key and the tracked columns whose changes create a new version.

    Extracts contain the entity's columns and ``extracted_at``. Comparisons are exact and null-safe.
    All window functions run after :meth:`screen`, so each window partition has at most one row per extract.
    """

    key: str
    tracked: tuple[str, ...]

    def screen(self, extracts: DataFrame) -> DataFrame:
        """Deduplicate to one row per key and extract, with a ``copies`` count and a ``reject_reason`` if invalid."""
        attributes = struct(
            *(name for name in extracts.columns if name not in (self.key, EXTRACTED_AT))
        )
        reason = when(col(self.key).isNull(), "null_key").when(
            col("low") != col("high"), "conflicting_rows"
        )
        return (
            extracts.groupBy(self.key, EXTRACTED_AT)
            .agg(
                F.min(attributes).alias("low"),
                F.max(attributes).alias("high"),
                count("*").alias("copies"),
            )
            .select(
                self.key, "low.*", EXTRACTED_AT, "copies", reason.alias("reject_reason")
            )
        )

    def accepted(self, screened: DataFrame) -> DataFrame:
        """Return the valid rows from :meth:`screen` as candidate versions with a ``valid_from``."""
        valid_rows = screened.where(col("reject_reason").isNull())
        return valid_rows.drop("copies", "reject_reason").withColumnRenamed(
            EXTRACTED_AT, "valid_from"
        )

    def rejected(self, extracts: DataFrame, screened: DataFrame) -> DataFrame:
        """Return every extract row rejected by :meth:`screen`, with its ``reject_reason``."""
        rejected_keys = screened.where(col("reject_reason").isNotNull()).select(
            self.key, EXTRACTED_AT, "reject_reason"
        )
        return skew_join(
            extracts, rejected_keys, [self.key, EXTRACTED_AT], null_safe=True
        )

    def outcome(self, partition_cols: Sequence[str] = ()) -> Column:
        """Classify each candidate as 'new', 'changed' or 'unchanged'.

        Each is compared with the previous candidate that has the same key and ``partition_cols``.
        """
        current = struct(*self.tracked)
        previous = lag(current).over(self._timeline(*partition_cols))
        return (
            when(previous.isNull(), "new")
            .when(previous != current, "changed")
            .otherwise("unchanged")
        )

    def versions(self, candidates: DataFrame) -> DataFrame:
        """Drop unchanged candidates and set each version's ``valid_to`` to the next version's ``valid_from``."""
        changes = candidates.withColumn("_outcome", self.outcome()).where(
            col("_outcome") != "unchanged"
        )
        return changes.drop("_outcome").withColumn(
            "valid_to", lead("valid_from").over(self._timeline())
        )

    def replay(self, extracts: DataFrame) -> DataFrame:
        """Rebuild the history in a single pass, with the same result as applying the extracts in order."""
        return self.versions(self.accepted(self.screen(extracts)))

    def in_force(
        self,
        facts: DataFrame,
        history: DataFrame,
        at: str,
        or_earlier: Column | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Left join each fact to the version valid at its ``at`` timestamp (a point-in-time join).

        A fact exactly on a version boundary matches the newer version. A version that satisfies ``or_earlier`` also
        matches facts that precede it or have a null timestamp. The join is salted for the ``hot`` keys.
        """
        event_time = col(at)
        valid_to = col("valid_to")
        is_effective = when(
            col("valid_from") <= event_time, valid_to.isNull() | (event_time < valid_to)
        ).otherwise(or_earlier)
        return skew_join(facts, history, self.key, "left", where=is_effective, hot=hot)

    def _timeline(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy("valid_from")
