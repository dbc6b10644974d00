"""Read the latest orders and order lines for a date range without deduplicating the full history."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_of
from tillhouse.operators.joins import find_hot_keys, build_range_filter, skew_join
from tillhouse.operators.versions import filter_latest_versions
from tillhouse.sources.raw import RawSource
from tillhouse.sources.schemas import LOADED_AT, ORDER_ITEMS, ORDERS
from tillhouse.storage.scratch import materialize


def read_orders_between(
    source: RawSource, start_date: date, end_date: date
) -> DataFrame:
    """Return orders whose latest version falls in the inclusive date range, without their string columns."""
    orders_df = source.read(ORDERS).drop(*ORDERS.widths)
    return filter_latest_versions(
        orders_df.where(date_of("order_timestamp").between(start_date, end_date)),
        orders_df,
        ORDERS.key,
        LOADED_AT,
    )


def read_lines_and_orders_between(
    source: RawSource, start_date: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return lines whose latest version belongs to an order from :func:`read_orders_between`, and those orders."""
    orders_df = materialize(read_orders_between(source, start_date, end_date))
    lines_df = source.read(ORDER_ITEMS).drop(*ORDER_ITEMS.widths)
    candidates_df = lines_df.where(build_range_filter(orders_df, "order_id"))
    matched_df = skew_join(
        candidates_df,
        orders_df.select("order_id"),
        "order_id",
        "semi",
        hot=find_hot_keys(candidates_df, "order_id"),
    )
    return (
        filter_latest_versions(matched_df, lines_df, ORDER_ITEMS.key, LOADED_AT),
        orders_df,
    )
