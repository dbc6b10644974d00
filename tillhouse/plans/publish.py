"""Write-audit-publish: the sales fact becomes visible only after its staged files pass the data tests."""

from dataclasses import dataclass

from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.defaults import AUDIT_SCHEMA
from tillhouse.functions.money import sum_amount_or_zero
from tillhouse.models.sales import monthly_sales
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import merge_aggregates
from tillhouse.quality.data_tests import negative_orders
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class PublishResult:
    """The row counts and outcome of a publish attempt."""

    candidate_rows: int
    quarantined_rows: int
    failing_rows: int
    published: bool


def publish_sales(
    source: RawSource, warehouse: Warehouse, quarantine: bool = False
) -> PublishResult:
    """Replace ``fact_sales`` and ``monthly_sales`` if no amount is negative and totals exactly match the source.

    With ``quarantine``, negative orders go to ``audit.fact_sales_quarantine`` instead of failing the attempt.
    A failed attempt leaves all tables unchanged.
    """
    sales = FACT_SALES.read(source)
    amount = col("total_order_amount")
    is_quarantined = coalesce(amount < 0, lit(False)) & lit(quarantine)

    fact = warehouse.table(FACT_SALES.name, partition_by=FACT_SALES.partition_by)
    quarantine_table = warehouse.table("fact_sales_quarantine", AUDIT_SCHEMA)
    outputs = {
        fact: sales.where(~is_quarantined),
        quarantine_table: sales.where(is_quarantined),
    }
    fact_version, quarantine_version = run_concurrently(
        warehouse.spark,
        lambda table: table.stage(outputs[table]),
        [fact, quarantine_table],
    )
    candidate = fact.read(version=fact_version)
    quarantined = quarantine_table.read(version=quarantine_version)

    metrics = merge_aggregates(
        candidate.agg(
            count("*").alias("candidate_rows"),
            sum_amount_or_zero(amount).alias("candidate_total"),
        ),
        quarantined.agg(
            count("*").alias("quarantined_rows"),
            sum_amount_or_zero(amount).alias("quarantined_total"),
        ),
        negative_orders(candidate).figures.select("failing_rows"),
        sales.agg(sum_amount_or_zero(amount).alias("raw_total")),
    ).first()
    passed = (
        metrics.failing_rows == 0
        and metrics.candidate_total + metrics.quarantined_total == metrics.raw_total
    )
    if passed:
        mart = warehouse.table("monthly_sales")
        mart_version = mart.stage(monthly_sales(candidate))
        quarantine_table.publish(quarantine_version)
        fact.publish(fact_version)
        mart.publish(mart_version)
    return PublishResult(
        metrics.candidate_rows, metrics.quarantined_rows, metrics.failing_rows, passed
    )
