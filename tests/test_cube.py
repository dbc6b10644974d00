"""Tests that cube distinct counts are exact and that partition count, not partition size, grows with the input."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from tests.support import get_executed_plan, collect_sorted
from tillhouse.operators import frames
from tillhouse.operators.cube import cube_distinct


def test_cube_distinct_scales_partition_count_with_grouping_sets(spark, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_TASK", 40, raising=False)
    df = spark.range(230).selectExpr(
        "nullif(id % 170, 0) AS buyer", "nullif(id % 3, 0) AS store", "id % 7 AS day"
    )
    partial_counts_df = cube_distinct(df, ["store", "day"], "buyer", "buyers")
    result_df = partial_counts_df.groupBy("store", "day", "grouping_level").agg(
        F.sum("buyers")
    )
    assert collect_sorted(result_df) == collect_sorted(
        df.cube("store", "day").agg(grouping_id(), count_distinct("buyer"))
    )
    assert re.search(r"hashpartitioning\(buyer#\w+, 23\)", get_executed_plan(result_df))
