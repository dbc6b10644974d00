"""A conformed copy of the star schema, for tools that join and group without handling raw data quality issues.

It has unique ids, normalized labels and referential integrity, so an inner join neither drops nor duplicates
rows.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    translate,
    trim,
)

from tillhouse.defaults import AUDIT_SCHEMA, CONFORMED_SCHEMA
from tillhouse.models.sales import orphaned_lines
from tillhouse.models.staging import (
    DIM_CUSTOMERS,
    DIM_ORDER_ITEMS,
    DIM_PRODUCTS,
    DIM_STORES,
    FACT_SALES,
    STAR_TABLES,
    StarTable,
)
from tillhouse.operators.frames import merge_aggregates, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.quality.data_tests import FailedCheckError
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table, Version
from tillhouse.storage.warehouse import Warehouse

LABEL_COLUMNS = "region category brand city country department order_status payment_method inventory_movement".split()

# Dimensions that get an inferred member (a placeholder row) for each missing id that other tables reference.
_INFERRED_MEMBER_DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_STORES)


def normalize_labels(df: DataFrame) -> DataFrame:
    """Normalize each label to a canonical spelling, and flag changed rows in a ``respelled`` column.

    Values are trimmed and empty strings become null. Values that differ only in ASCII case take their most frequent
    spelling, with ties going to the first in code point order.
    """
    result = df.withColumn("respelled", lit(False))
    for label in (name for name in LABEL_COLUMNS if name in df.columns):
        trimmed = nullif(trim(label), lit(""))
        lowercased = translate(trimmed, ascii_uppercase, ascii_lowercase)
        counts = df.groupBy(
            lowercased.alias("folded"), trimmed.alias("spelling")
        ).count()
        canonical = counts.groupBy("folded").agg(
            F.min(struct(-col("count"), "spelling"))["spelling"].alias("usual")
        )
        updates = {
            label: col("usual"),
            "respelled": col("respelled") | ~col(label).eqNullSafe(col("usual")),
        }
        joined = skew_join(
            result.withColumn("folded", lowercased),
            materialize(canonical),
            "folded",
            "left",
        )
        result = joined.withColumns(updates).drop("folded", "usual")
    return result


@scratch_scope()
def load_conformed_star(
    source: RawSource, warehouse: Warehouse, schema: str = CONFORMED_SCHEMA
) -> DataFrame:
    """Replace the seven conformed tables in ``schema``, and return a load report with row counts per table.

    Orphaned order lines overwrite ``audit.conformed_line_quarantine``. No table is published unless the staged
    ids are unique and every foreign key resolves.
    """
    spark = warehouse.spark
    latest_dfs = run_concurrently(
        spark,
        lambda star: materialize(star.stage(source.current(star.raw))),
        STAR_TABLES,
    )
    current = dict(zip(STAR_TABLES, latest_dfs, strict=True))
    lines = current[DIM_ORDER_ITEMS]
    sales = current[FACT_SALES]
    valid = current | {
        DIM_ORDER_ITEMS: materialize(
            skew_join(lines, sales.select("order_id"), "order_id", "semi")
        )
    }

    def stage_table(star: StarTable) -> tuple[Table, Version, DataFrame]:
        table = warehouse.table(star.name, schema, star.partition_by)
        normalized = normalize_labels(valid[star])
        inferred = (
            materialize(_find_missing_keys(star, valid))
            if star in _INFERRED_MEMBER_DIMENSIONS
            else normalized.limit(0)
        )
        version = table.stage(union_by_name([normalized, inferred]).drop("respelled"))
        count_inputs = {
            "raw": source.read(star.raw),
            "newest": current[star],
            "placeholder_rows": inferred,
        }
        counts = merge_aggregates(
            *(df.agg(count("*").alias(name)) for name, df in count_inputs.items()),
            normalized.agg(
                count("*").alias("kept"), count_if("respelled").alias("respelled_rows")
            ),
            table.read(version=version).agg(count("*").alias("stored_rows")),
        )
        return table, version, counts.withColumn("table_name", lit(star.name))

    tables, versions, counts = zip(
        *run_concurrently(spark, stage_table, STAR_TABLES), strict=True
    )
    _validate(
        {
            star: table.read(version=version)
            for star, table, version in zip(STAR_TABLES, tables, versions)
        }
    )
    warehouse.table("conformed_line_quarantine", AUDIT_SCHEMA).replace(
        orphaned_lines(lines, sales)
    )
    for table, version in zip(tables, versions, strict=True):
        table.publish(version)

    report = warehouse.table("conformed_load_report", AUDIT_SCHEMA)
    removed_counts = "raw - newest AS dropped_rows", "newest - kept AS quarantined_rows"
    report.replace(
        union_by_name(counts).selectExpr(
            "table_name",
            *removed_counts,
            "respelled_rows",
            "placeholder_rows",
            "stored_rows",
        )
    )
    return report.read()


def _find_missing_keys(
    target: StarTable, tables: Mapping[StarTable, DataFrame]
) -> DataFrame:
    """Return the ids that other tables reference but that are missing from ``target``."""
    key = target.raw.key
    foreign_keys = union_by_name(
        df.select(key)
        for star, df in tables.items()
        if star is not target and key in df.columns
    )
    return foreign_keys.dropna().distinct().join(tables[target], key, "anti")


def _validate(tables: Mapping[StarTable, DataFrame]) -> None:
    violations = [
        df.groupBy(star.raw.key)
        .count()
        .where("count > 1")
        .select(lit(f"{star.name} repeats"), star.raw.key)
        for star, df in tables.items()
    ]
    violations += [
        _find_missing_keys(star, tables).select(lit(f"{star.name} lacks"), "*")
        for star in (*_INFERRED_MEMBER_DIMENSIONS, FACT_SALES)
    ]
    if violation := union_by_name(
        df.toDF("problem", "id") for df in violations
    ).first():
        raise FailedCheckError(f"{violation.problem} id {violation.id}")
