"""Bronze, silver and gold layers, stored under a root directory or in the Spark catalog."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.sources.catalog import CatalogTable
from tillstar.sources.folder import Folder
from tillstar.sources.inputs import Star
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import scratch_folder
from tillstar.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")


class LayerStore(ABC):
    """Base class for reading and overwriting bronze, silver and gold tables in a full build."""

    spark: SparkSession

    @abstractmethod
    def create_layers(self, *layers: str) -> None:
        """Create any missing storage for the given layers (default: all)."""

    @abstractmethod
    def table(self, layer: str, name: str) -> Table | CatalogTable:
        """Return a handle to a table, which may not exist yet."""

    def check(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Raise if any overwrite would be rejected, so a job can fail before writing anything."""
        for name, df in tables.items():
            self.table(layer, name).check(df)

    def save(
        self, layer: str, name: str, df: DataFrame, split_by: Column | None = None
    ) -> DataFrame:
        """Overwrite a table, rejecting schema changes, and read it back."""
        return self.table(layer, name).overwrite(df, split_by).read()

    def star(self) -> Star:
        """Read the star schema from the silver layer."""
        return Star(*(self.table("silver", name).read() for name in Star._fields))


class CatalogLayerStore(LayerStore):
    """Managed tables in the Spark catalog, with a configured namespace for each layer."""

    def __init__(
        self,
        spark: SparkSession,
        namespaces: Mapping[str, str],
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.namespaces = namespaces
        self.table_format = table_format

    def create_layers(self, *layers: str) -> None:
        """Create any missing namespaces for the given layers (default: all)."""
        for layer in layers or self.namespaces:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [self.namespaces[layer]]
            )

    def table(self, layer: str, name: str) -> CatalogTable:
        """Return a handle to a table, which may not exist yet."""
        return CatalogTable(
            self.spark, f"{self.namespaces[layer]}.{name}", self.table_format
        )


class Warehouse(LayerStore):
    """Bronze, silver and gold tables, along with their jobs' journals and checkpoints.

    If ``name`` is given, tables are also registered in the catalog as ``<layer>_<name>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        if name is not None and not re.fullmatch(r"[A-Za-z0-9_]+", name):
            raise ValueError(
                f"a warehouse name has only letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = name
        self._created: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, for working copies and trial runs."""
        return cls(spark, scratch_folder(spark).path)

    @classmethod
    @contextmanager
    def on_trial(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a temporary warehouse with unique catalog namespaces that are dropped on exit."""
        warehouse = cls(spark, scratch_folder(spark).path, f"trial_{uuid4().hex}")
        try:
            yield warehouse
        finally:
            for layer in warehouse._created:
                spark.sql(f"DROP SCHEMA {layer}_{warehouse.name} CASCADE")

    def as_catalog(self, table_format: str = "parquet") -> CatalogLayerStore:
        """Return a store that uses this warehouse's namespaces for managed tables, not views."""
        if not self.name:
            raise ValueError("only a warehouse with a name has namespaces")
        self.create_layers()
        namespaces = {layer: f"{layer}_{self.name}" for layer in LAYERS}
        return CatalogLayerStore(self.spark, namespaces, table_format)

    def create_layers(self, *layers: str) -> None:
        """Create any missing directories and namespaces for the given layers (default: all)."""
        for layer in set(layers or LAYERS) - self._created:
            if layer not in LAYERS:
                raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
            (self.root / layer).create()
            if self.name:
                statement = f"CREATE SCHEMA IF NOT EXISTS {layer}_{self.name} LOCATION {{folder}}"
                self.spark.sql(statement, folder=(self.root / "managed" / layer).uri)
            self._created.add(layer)

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet, creating its layer if needed."""
        self.create_layers(layer)
        view = f"{layer}_{self.name}.{name}" if self.name else None
        return Table(self.root / layer / name, view)

    def tables(self) -> dict[str, Table]:
        """Return all written tables, keyed by ``<layer>.<name>``."""
        return {
            f"{layer}.{name}": self.table(layer, name)
            for layer in LAYERS
            for name, _ in (
                path.split("/") for path in (self.root / layer).glob("*/_published")
            )
        }

    def journal(self, job: str) -> Journal:
        """Return the journal that tracks a job's progress between runs."""
        return Journal(self.root / "journal" / job)
