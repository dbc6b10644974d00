"""Tests for atomic table commits, idempotent batch writes and catalog recovery across sessions."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import create_df, collect_sorted
from tillhouse import Warehouse
from tillhouse.storage.files import ConcurrentWriteError, Folder
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    materialize_and_release,
)
from tillhouse.storage.tables import Batch, MissingTableError


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).where(
        when(col("id") < 90, True).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table("dwh.numbers"))
        == [(0,), (1,), (2,)]
    )


def test_self_referencing_overwrite_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.select((col("id") + 10).alias("shifted")))
    assert collect_sorted(snapshot) == [(0,), (1,)]
    assert collect_sorted(spark.sql("SELECT shifted FROM dwh.numbers")) == [
        (10,),
        (11,),
    ]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    warehouse.table("numbers", partition_by="id % 3").replace(spark.range(6))
    table = warehouse.table("numbers")
    unchanged_files = set(table.read(["0", "2"]).inputFiles())
    table.replace(spark.range(10, 11), ["1"])
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table("dwh.numbers"))
        == [(0,), (2,), (3,), (5,), (10,)]
    )
    assert unchanged_files < set(table.read().inputFiles())
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=1"
    ]


def test_append_skips_duplicate_batch_and_rejects_older_batch(spark, warehouse):
    table = warehouse.table("numbers")
    for batch in (
        Batch("till", 0),
        Batch("till", 1),
        Batch("till", 1),
        Batch("web", 0),
    ):
        table.append(spark.range(1), batch=batch)
    assert table.read().count() == 3
    with pytest.raises(ValueError, match="holds batch 1"):
        table.append(spark.range(1), batch=Batch("till", 0))


def test_compaction_preserves_rows_and_committed_batch_ids(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in range(2):
        table.append(spark.range(batch_id, batch_id + 1), batch=Batch("till", batch_id))
    table.compact()
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert len(table.current().folders) == 1
    assert table.has_taken(Batch("till", 1))


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).select(col("id").cast("string")))


def test_second_concurrent_writer_fails(spark, warehouse):
    table = warehouse.table("numbers")
    first_version = table.stage(spark.range(1))
    second_version = table.stage(spark.range(2))
    with pytest.raises(MissingTableError):
        table.read()
    assert table.unused_folders() == []
    table.publish(first_version)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second_version)
    assert table.read().count() == 1
    assert table.unused_folders() == [f"{table.location}/{second_version.folders[0]}"]


def test_schema_names_are_trimmed_unprefixed_and_validated(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), default_schema=" sandbox ")
    assert warehouse.table("sales").name == "sandbox.sales"
    assert warehouse.table("sales", "  finance ").name == "finance.sales"
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.table("sales", "../finance")


def test_attach_restores_catalog_entries_from_storage(spark, tmp_path):
    location = str(tmp_path / "year's end")
    original_warehouse = Warehouse(spark, location, default_schema="finance")
    original_warehouse.table("numbers").replace(spark.range(2))
    original_warehouse.publish_view(
        "doubled", "SELECT 2 * id AS even FROM finance.numbers"
    )
    for name in ("numbers", "doubled"):
        spark.sql(f"DROP VIEW finance.{name}")
    Warehouse(spark, location).attach()
    assert spark.table("finance.numbers").count() == 2
    assert collect_sorted(spark.table("finance.doubled")) == [(0,), (2,)]


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, warehouse):
    table = KeyedTable(
        warehouse, "stock", ["sku"], visible="units > 0", compact_every=2
    )
    expected = {}
    for changes in (
        [(1, 5), (2, 5), (None, 5)],
        [(1, 6)],
        [(None, 7), (2, 0)],
        [(3, 1)],
    ):
        table.upsert(create_df(spark, "sku long, units int", changes))
        expected |= dict(changes)
        visible_rows = {(sku, units) for sku, units in expected.items() if units}
        assert (
            set(collect_sorted(table.read()))
            == set(collect_sorted(spark.table("dwh.stock")))
            == visible_rows
        )
        assert len(table.changes.current().folders) <= 2


def test_keyed_table_looks_up_stored_rows_by_key(spark, warehouse):
    table = KeyedTable(warehouse, "stock", ["sku"])
    schema = "sku long, units int"
    assert collect_sorted(table.stored_for(create_df(spark, schema, [(1, 0)]))) == []
    table.upsert(create_df(spark, schema, [(None, 4), (1, 5), (2, 6), (3, 7)]))
    for keys, expected in (
        ([], []),
        ([None], [(None, 4)]),
        ([1, 3, 3, 9], [(1, 5), (3, 7)]),
    ):
        assert (
            collect_sorted(
                table.stored_for(create_df(spark, schema, [(sku, 0) for sku in keys]))
            )
            == expected
        )


def test_view_with_missing_files_does_not_block_name_reuse_or_attach(spark, warehouse):
    with scratch_scope():
        warehouse.publish_view(
            "numbers",
            f"SELECT * FROM parquet.`{materialize(spark.range(1)).inputFiles()[0]}`",
        )
    warehouse.table("numbers").replace(spark.range(2))
    with pytest.warns(UserWarning, match="dwh.numbers cannot be attached"):
        warehouse.attach()
    assert spark.table("dwh.numbers").count() == 2


def test_keyed_table_file_compaction_does_not_restore_stale_rows(spark, warehouse):
    table = KeyedTable(warehouse, "stock", ["sku"])
    for units in (5, 6):
        table.upsert(create_df(spark, "sku long, units int", [(1, units)]))
    table.changes.compact()
    assert collect_sorted(table.read()) == [(1, 6)]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(
        Path(urlparse(file).path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in files
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(5)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
    assert (
        unscoped_file.exists(),
        scoped_file.exists(),
        create_scratch_file().exists(),
    ) == (True, False, True)


def test_materialize_and_release_deletes_previous_scratch_table_but_not_input(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = materialize_and_release(input_df, input_df)
    second_df = materialize_and_release(first_df, first_df.where("id > 0"))
    assert not Path(urlparse(first_df.inputFiles()[0]).path).exists()
    assert (input_df.count(), second_df.count()) == (3, 2)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute(row_count):
        intermediates.append(materialize(spark.range(row_count)))
        return intermediates[0].where("id > 0")

    assert materialize_with_cleanup(compute, 3).count() == 2
    assert not Path(urlparse(intermediates[0].inputFiles()[0]).path).exists()


def test_latest_record_returns_most_recently_added_record(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.latest_record() is None
    for number in range(1, 20):
        folder.add_record({"number": number})
        assert (
            folder.latest_record()
            == Folder(spark, str(tmp_path)).latest_record()
            == {"number": number}
        )


def test_compaction_skips_large_folder(spark, warehouse):
    table = warehouse.table("numbers")
    for row_count in (100_000, 1, 1, 1):
        table.append(spark.range(0, row_count, 1, 1))
    large_folder = table.current().folders[0]
    table.compact(max_folders=3)
    assert (
        table.current().folders[:-1] == [large_folder]
        and table.read().count() == 100_003
    )


def test_temporary_warehouse_does_not_overwrite_persistent_catalog_entries(
    spark, warehouse
):
    warehouse.table("numbers").replace(spark.range(1))
    temp_table = Warehouse(spark).table("numbers")
    temp_table.replace(spark.range(5))
    assert (
        spark.table("dwh.numbers").count(),
        spark.table(temp_table.name).count(),
    ) == (1, 5)
