"""Warehouse storage: a root folder of tables, grouped by schema."""

import warnings
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import MART_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.storage import catalog
from tillhouse.storage.files import Folder, UniqueFolder
from tillhouse.storage.scratch import get_scratch_root
from tillhouse.storage.tables import VERSIONS_FOLDER, Table

_VIEWS_FOLDER = "_views"
_TRIAL_PREFIX = "trial_"


class Warehouse:
    """A collection of tables under ``location``, or under a new folder in shared scratch storage if that is None.

    The folder holds all state, so any later session can reopen it and resume. Catalog names such as
    ``dwh.fact_sales`` resolve to the warehouse that last wrote or attached them. A warehouse without a location runs
    in trial mode: if a persistent warehouse has used a schema, it uses ``trial_<schema>`` to avoid overwriting that
    schema's catalog entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        default_schema: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(
            spark, location or f"{get_scratch_root(spark)}/warehouse-{uuid4().hex}"
        )
        self.location = self._folder.location
        self.default_schema = (
            MART_SCHEMA
            if default_schema is None
            else catalog.validate_identifier(default_schema)
        )
        self._is_trial = location is None
        self._catalog_schemas: dict[str, str] = {}
        self._written: dict[str, UniqueFolder] = {}

    def schema(self, name: str | None = None) -> str:
        """Create a schema if it does not exist and return its catalog name. None selects the default schema."""
        name = (
            self.default_schema if name is None else catalog.validate_identifier(name)
        )
        with catalog.get_name_lock(name):
            if name not in self._catalog_schemas:
                is_persistent = catalog.is_schema_persistent(self.spark, name)
                catalog_schema = (
                    _TRIAL_PREFIX + name if self._is_trial and is_persistent else name
                )
                catalog.create_schema(
                    self.spark, catalog_schema, f"{self.location}/{catalog_schema}"
                )
                if not (self._is_trial or is_persistent):
                    catalog.mark_schema_persistent(self.spark, name)
                self._catalog_schemas[name] = catalog_schema
        return self._catalog_schemas[name]

    def table(
        self,
        name: str,
        schema: str | None = None,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> Table:
        """Return a :class:`Table` in this warehouse, whether or not it has been written yet."""
        schema = self.schema(schema)
        name = catalog.validate_identifier(name)
        location = f"{self.location}/{schema}/{name}"
        return Table(
            self.spark,
            f"{schema}.{name}",
            location,
            partition_by,
            rebalance,
            self._written,
        )

    def tables(self) -> list[Table]:
        """List all tables that have a committed version."""
        path_parts = (
            path.split("/") for path in self._folder.find(f"*/*/{VERSIONS_FOLDER}")
        )
        return [
            table
            for schema, name, _ in path_parts
            if (table := self.table(name, schema)).exists()
        ]

    def publish_view(
        self, name: str, query: str, schema: str | None = None
    ) -> DataFrame:
        """Register a query as a catalog view, persisting only its definition, and return the view as a DataFrame."""
        view = f"{self.schema(schema)}.{catalog.validate_identifier(name)}"
        definitions = self._definitions(view)
        with catalog.get_name_lock(view):
            catalog.publish_view(self.spark, view, query)
            latest = definitions.latest_record() or {"number": 0, "query": None}
            if query != latest["query"]:
                definitions.add_record({"number": latest["number"] + 1, "query": query})
            return self.spark.table(view)

    def attach(self) -> None:
        """Register the stored tables and views in the session catalog, for sessions without a persistent metastore.

        A view whose source is missing is skipped with a warning, since no table depends on it.
        """
        run_concurrently(self.spark, Table.register, self.tables())
        for view in sorted(
            {
                path.split("/")[1]
                for path in self._folder.find(f"{_VIEWS_FOLDER}/*/*.json")
            }
        ):
            self.schema(view.partition(".")[0])
            try:
                catalog.publish_view(
                    self.spark, view, self._definitions(view).latest_record()["query"]
                )
            except AnalysisException as exc:
                warnings.warn(f"{view} cannot be attached: {exc}", stacklevel=2)

    def job_folder(self, job_name: str) -> Folder:
        """Return the folder that holds a job's checkpoint state."""
        return Folder(
            self.spark, f"{self.location}/_jobs/{catalog.validate_identifier(job_name)}"
        )

    def _definitions(self, view: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{_VIEWS_FOLDER}/{view}")
