"""Command-line interface: ``tillhouse COMMAND --source FOLDER --warehouse FOLDER ...``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.catalogue import QUERIES, REPORTS
from tillhouse.defaults import REPORT_SCHEMA, SNAPSHOT_SCHEMA
from tillhouse.functions.dates import midnight
from tillhouse.models.staging import FACT_SALES
from tillhouse.plans.build import (
    ALL_TABLES,
    MartSettings,
    build_warehouse,
    resume_build,
)
from tillhouse.plans.conform import load_conformed_star
from tillhouse.plans.erasure import customer_tables, erase_inactive_customers
from tillhouse.plans.incremental import (
    current_sales_table,
    restate_months,
    upsert_orders,
)
from tillhouse.plans.load import load_order_files, load_raw_layer
from tillhouse.plans.nightly import run_night
from tillhouse.plans.publish import publish_sales
from tillhouse.plans.sales_lines import build_sales_lines
from tillhouse.plans.snapshot import (
    customer_snapshot,
    snapshot_customers,
    snapshot_dimension,
)
from tillhouse.plans.updates import apply_corrections, update_table
from tillhouse.quality.data_tests import run_data_tests
from tillhouse.session import start_session
from tillhouse.sources import schemas
from tillhouse.sources.order_files import read_order_files
from tillhouse.sources.raw import (
    FolderSource,
    RawLayerSource,
    RawSource,
    Source,
    filter_by_load_time,
)
from tillhouse.sources.synthetic import SyntheticChain
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import customers, matching, sales, stock

# Maps each streaming job name to its function and the tables it reads as streams.
STREAMS = {
    "fact_sales": (sales.keep_sales_fact, [schemas.ORDERS]),
    "monthly_sales": (sales.keep_monthly_sales, [schemas.ORDERS]),
    "store_revenue_windows": (sales.keep_store_revenue_windows, [schemas.ORDERS]),
    "quality_monitor": (sales.monitor_order_quality, [schemas.ORDERS]),
    "customer_segments": (customers.keep_customer_segments, [schemas.ORDERS]),
    "customer_snapshot": (customers.keep_customer_history, [schemas.CUSTOMER_EXTRACTS]),
    "latest_stock": (stock.keep_latest_stock, [schemas.INVENTORY]),
    "stockout_alerts": (stock.raise_stockout_alerts, [schemas.INVENTORY]),
    "sales_velocity": (stock.keep_sales_velocity, [schemas.ORDER_ITEMS]),
    "order_line_match": (
        matching.match_lines_to_headers,
        [schemas.ORDER_ITEMS, schemas.ORDERS],
    ),
}

_RAW_TABLES = {table.name: table for table in schemas.RAW_TABLES}
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if data failed a test, and 0 otherwise."""
    options = _build_parser().parse_args(argv)
    with scratch_scope():
        return options.run(options) or 0


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(start_session(), options.warehouse, options.schema)


def _folder(options: Namespace) -> FolderSource:
    return FolderSource(start_session(), options.source)


def _raw(options: Namespace) -> RawSource:
    source = _folder(options) if options.source else RawLayerSource(_warehouse(options))
    return source.before(options.loaded_before)


def _settings(options: Namespace) -> MartSettings:
    return MartSettings(**_filter_kwargs(MartSettings, **vars(options)))


def _show_or_write(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _generate(options: Namespace) -> None:
    """Write synthetic raw tables to a new source folder."""
    SyntheticChain(
        start_session(), midnight(options.as_of), options.scale, options.seed
    ).write(options.source)


def _load(options: Namespace) -> None:
    """Append a delivery of the seven raw tables to the raw layer."""
    _show_or_write(
        load_raw_layer(
            _folder(options), _warehouse(options), datetime.now(), options.delivery
        )
    )


def _load_files(options: Namespace) -> None:
    """Append the order files that have not been loaded yet to the raw layer."""
    if options.files:
        lines = read_order_files(start_session(), options.files)
    else:
        lines = _folder(options).read(schemas.ORDER_EXPORT_LINES)
    _show_or_write(
        load_order_files(lines, _warehouse(options)).groupBy("reject_reason").count()
    )


def _build(options: Namespace) -> None:
    """Rebuild the star schema and the marts."""
    _show_or_write(
        build_warehouse(
            _raw(options),
            _warehouse(options),
            options.as_of,
            options.only,
            _settings(options),
        )
    )


def _resume(options: Namespace) -> None:
    """Resume an interrupted build."""
    _show_or_write(resume_build(_raw(options), _warehouse(options)))


def _test(options: Namespace) -> int:
    """Run the built-in and custom data tests on the stored tables."""
    custom_tests = {
        path.stem: path.read_text(encoding="utf-8") for path in options.files
    }
    report = run_data_tests(
        _raw(options),
        _warehouse(options),
        options.only,
        custom=custom_tests,
        strict=options.strict,
    )
    _show_or_write(report.results)
    return int(not report.passed)


def _snapshot(options: Namespace) -> None:
    """Snapshot the stored customer dimension into the customer history table."""
    snapshot_customers(_warehouse(options), options.at)


def _track(options: Namespace) -> None:
    """Snapshot a raw table into its own history table."""
    table = _RAW_TABLES[options.table]
    target = {"name": options.name, "schema": options.into, "run_at": options.at}
    snapshot_dimension(
        _warehouse(options),
        _raw(options).read(table),
        key=table.key,
        checked=options.check,
        **target,
    )


def _conform(options: Namespace) -> None:
    """Rebuild the conformed star schema."""
    _show_or_write(load_conformed_star(_raw(options), _warehouse(options)))


def _allocate(options: Namespace) -> None:
    """Rebuild the sales fact at order-line grain."""
    build_sales_lines(_raw(options), _warehouse(options))


def _erase(options: Namespace) -> None:
    """Erase the names and emails of inactive customers, and list the superseded folders that must now expire."""
    source = _raw(options).before(None)
    warehouse = _warehouse(options)
    customer_dfs = [
        source.read(schemas.CUSTOMERS),
        *(table.read() for table in customer_tables(warehouse)),
    ]
    if options.extracts:
        customer_dfs.append(
            FolderSource(start_session(), options.extracts).read(
                schemas.CUSTOMER_EXTRACTS
            )
        )
    erasure = erase_inactive_customers(
        warehouse, customer_dfs, source.read(schemas.ORDERS), options.inactive_since
    )
    for folder in erasure.folders_to_expire:
        print(folder)


def _history(options: Namespace) -> None:
    """Show every stored version of one customer."""
    _show_or_write(
        customer_snapshot(_warehouse(options))
        .versions_of(options.customer_id)
        .orderBy("valid_from")
    )


def _nightly(options: Namespace) -> None:
    """Rebuild, test and snapshot."""
    _show_or_write(
        run_night(_raw(options), _warehouse(options), options.as_of, _settings(options))
    )


def _publish(options: Namespace) -> int:
    """Replace the sales fact and the monthly mart, but only if the new fact passes its tests."""
    result = publish_sales(_raw(options), _warehouse(options), options.quarantine)
    print(result)
    return int(not result.published)


def _upsert(options: Namespace) -> None:
    """Upsert a batch of orders into the current orders table."""
    upsert_orders(
        current_sales_table(_warehouse(options)),
        _folder(options).read(schemas.ORDERS),
        options.load,
    )


def _restate(options: Namespace) -> None:
    """Recompute the months of the monthly mart that have received orders since it was built."""
    orders = _raw(options).read(schemas.ORDERS)
    new_sales = FACT_SALES.stage(filter_by_load_time(orders, options.since, None))
    _show_or_write(
        restate_months(
            _warehouse(options).table("monthly_sales"),
            FACT_SALES.stage(orders),
            new_sales,
        )
    )


def _update(options: Namespace) -> None:
    """Set columns on the matching rows of a stored table."""
    assignments = {column: expr(value) for column, value in options.set}
    update_table(
        _warehouse(options).table(options.table), expr(options.where), assignments
    )


def _correct(options: Namespace) -> None:
    """Apply the queued order corrections to the stored sales fact."""
    apply_corrections(
        _warehouse(options), _folder(options).read(schemas.ORDER_CORRECTIONS)
    )


def _stream(options: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --interval."""
    job, tables = STREAMS[options.job]
    source = _folder(options)
    needs_complete_loads = job in (
        customers.keep_customer_history,
        stock.raise_stockout_alerts,
    )
    streams = [
        source.stream(table, options.files_per_batch, needs_complete_loads)
        for table in tables
    ]
    if job is stock.keep_sales_velocity:
        streams.append(FACT_SALES.read(source))
    job(
        *streams,
        _warehouse(options),
        interval=options.interval,
        **_filter_kwargs(job, as_of=options.as_of),
    )


def _query(options: Namespace) -> None:
    """Run a built-in query on a source folder, and show its result or write it to a new Parquet folder."""
    _show_or_write(
        _execute_query(options.name, options.source, options.as_of), options.output
    )


def _sql(options: Namespace) -> None:
    """Run SQL on the warehouse's tables and views, and show its result or write it to a new Parquet folder."""
    _warehouse(options).attach()
    _show_or_write(start_session().sql(options.statement), options.output)


def _report(options: Namespace) -> None:
    """Store the results of reports, audits and forecasts as tables in the reports schema."""
    source = _raw(options).for_many_reports()
    warehouse = _warehouse(options)
    for name in options.names:
        with scratch_scope():
            warehouse.table(name, REPORT_SCHEMA).replace(
                _execute_query(name, source, options.as_of, warehouse)
            )


def _compact(options: Namespace) -> None:
    """Compact partitions fragmented by repeated appends, and list unreferenced folders."""
    for table in _warehouse(options).tables():
        table.compact(options.max_folders)
        for folder in table.unused_folders():
            print(folder)


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _execute_query(
    name: str, source: Source, as_of: date, warehouse: Warehouse | None = None
) -> DataFrame:
    query = QUERIES[name]
    cutoff = as_of + timedelta(days=1)
    return query(
        start_session(),
        source,
        **_filter_kwargs(query, as_of=as_of, cutoff=cutoff, warehouse=warehouse),
    )


def _filter_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(function).parameters
    }


def _build_parser() -> ArgumentParser:
    (
        folder_args,
        raw_args,
        warehouse_args,
        as_of_args,
        run_at_args,
        mart_args,
        output_args,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    folder_args.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per input table",
    )
    raw_args.add_argument(
        "--source", help="folder of raw tables (default: the warehouse's own raw layer)"
    )
    raw_args.add_argument(
        "--loaded-before",
        type=datetime.fromisoformat,
        help="ignore rows loaded from this time on",
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--schema", help="schema of the star tables and marts (default: dwh)"
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="business day (default: today)",
    )
    run_at_args.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="run time (default: now)",
    )
    for name, value in asdict(MartSettings()).items():
        mart_args.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=value,
            help=f"(default: {value})",
        )
    output_args.add_argument(
        "--output",
        help="new folder for the whole result (default: show its first rows)",
    )

    parser = ArgumentParser(
        prog="tillhouse", description="A retail analytics warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    generate = add_command("generate", _generate, folder_args, as_of_args)
    generate.add_argument(
        "--scale", type=float, default=1.0, help="1 gives a million order lines"
    )
    generate.add_argument("--seed", type=int, default=0)
    load = add_command("load", _load, folder_args, warehouse_args)
    load.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="ascending; repeat it to finish a stopped load",
    )
    input_group = add_command(
        "load-files", _load_files, warehouse_args
    ).add_mutually_exclusive_group(required=True)
    input_group.add_argument("--files", help="folder of delimited order files")
    input_group.add_argument(
        "--source", help="folder with their lines as order_export_lines.parquet"
    )
    build = add_command(
        "build", _build, raw_args, warehouse_args, as_of_args, mart_args
    )
    build.add_argument(
        "--only", nargs="+", choices=ALL_TABLES, default=ALL_TABLES, metavar="TABLE"
    )
    add_command("resume", _resume, raw_args, warehouse_args)
    add_command("conform", _conform, raw_args, warehouse_args)
    add_command("allocate", _allocate, raw_args, warehouse_args)
    test = add_command("test", _test, raw_args, warehouse_args)
    test.add_argument(
        "files", nargs="*", type=Path, metavar="FILE", help="a SELECT of offending rows"
    )
    test.add_argument("--only", nargs="+", metavar="NAME")
    test.add_argument(
        "--strict",
        action="store_true",
        help="also fail on an empty side or multiplied rows",
    )
    add_command("snapshot", _snapshot, warehouse_args, run_at_args)
    track = add_command("track", _track, raw_args, warehouse_args, run_at_args)
    track.add_argument("table", choices=_RAW_TABLES)
    track.add_argument(
        "--check",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="a change in these opens a version",
    )
    track.add_argument("--name", required=True, help="name of the history table")
    track.add_argument(
        "--into",
        default=SNAPSHOT_SCHEMA,
        metavar="SCHEMA",
        help="its schema (default: snapshots)",
    )
    erase = add_command("erase", _erase, raw_args, warehouse_args)
    erase.add_argument(
        "--inactive-since", type=date.fromisoformat, required=True, metavar="DAY"
    )
    erase.add_argument(
        "--extracts", help="source folder whose customer extracts show sign-ups too"
    )
    add_command("history", _history, warehouse_args).add_argument(
        "customer_id", type=int
    )
    add_command("nightly", _nightly, raw_args, warehouse_args, as_of_args, mart_args)
    publish = add_command("publish", _publish, raw_args, warehouse_args)
    publish.add_argument(
        "--quarantine",
        action="store_true",
        help="set negative orders aside instead of failing",
    )
    add_command("upsert", _upsert, folder_args, warehouse_args).add_argument(
        "--load", required=True, help="unique name of the load"
    )
    restate = add_command("restate", _restate, raw_args, warehouse_args)
    restate.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="first load that the mart lacks",
    )
    update = add_command("update", _update, warehouse_args)
    update.add_argument("table")
    update.add_argument("--where", required=True, metavar="SQL")
    update.add_argument(
        "--set", required=True, nargs=2, action="append", metavar=("COLUMN", "SQL")
    )
    add_command("correct", _correct, folder_args, warehouse_args)
    stream = add_command("stream", _stream, folder_args, warehouse_args, as_of_args)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--interval", help="time between batches, such as '5 minutes'")
    stream.add_argument("--files-per-batch", type=int)
    add_command("query", _query, folder_args, as_of_args, output_args).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("report", _report, raw_args, warehouse_args, as_of_args).add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME"
    )
    compact = add_command("compact", _compact, warehouse_args)
    compact.add_argument(
        "--max-folders",
        type=int,
        default=50,
        help="leave partitions with this many or fewer",
    )
    add_command("list", _list)
    return parser
