"""Parquet tables with staged writes and atomic commits.

Spark's built-in Parquet overwrite deletes the old rows before writing the new ones, accepts any
schema, and cannot read from the path it overwrites. Each write therefore goes to a new directory
and becomes visible once a manifest lists it among the table's current directories::

    silver/fact_orders/1-3f2a9c1e/part=2019-09/...
    silver/fact_orders/1-3f2a9c1e/part=2019-10/...
    silver/fact_orders/2-77b0d4aa/part=2019-10/...     replaces that month
    silver/fact_orders/_published/0000000002.json

An interrupted job leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Collection
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from tillstar.schemas import to_ddl, quoted
from tillstar.sources.folder import Folder, escape_glob
from tillstar.sources.journal import Journal

# Name of the single partition created by an unpartitioned overwrite.
FULL_TABLE_PART = "whole"


class SchemaChangeError(ValueError):
    """Raised when a write would change a table's column names or types."""


def require_same_schema(
    table: str, stored_schema: dict[str, str], new_schema: dict[str, str]
) -> None:
    """Raise if column names or types differ, listing every mismatch. Column order is ignored."""
    differences = ", ".join(
        f"{name} ({stored_schema.get(name, 'absent')} -> {new_schema.get(name, 'absent')})"
        for name in stored_schema | new_schema
        if stored_schema.get(name) != new_schema.get(name)
    )
    if differences:
        raise SchemaChangeError(f"refusing to change {table}: {differences}")


def batch_part(batch: int) -> str:
    """Return the partition name for an appended batch."""
    return f"batch-{batch}"


class Table:
    """A warehouse table. Every write validates the schema and commits atomically.

    If ``view`` is given, that catalog view is kept in sync with the table for SQL and BI clients.
    """

    def __init__(self, folder: Folder, view: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.view = view
        self._published = Journal(folder / "_published")

    def writes(self) -> int:
        """Return the number of committed writes, which changes atomically with the data."""
        return self._published.length()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.writes() > 0

    def parts(self) -> dict[str, str]:
        """Return the current subdirectory of each partition."""
        return self._published.latest().get("parts", {})

    def has_batch(self, batch: int) -> bool:
        """Return whether an appended batch with this ID is committed."""
        return batch_part(batch) in self.parts()

    def is_split(self) -> bool:
        """Return whether all rows were written with ``split_by``, allowing partition overwrites."""
        return all("/part=" in subfolder for subfolder in self.parts().values())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        manifest = self._published.latest()
        if not manifest:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        paths = [
            escape_glob((self.folder / subfolder).path)
            for partition, subfolder in manifest["parts"].items()
            if partitions is None or partition in partitions
        ]
        reader = self.spark.read.schema(to_ddl(manifest["columns"]))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def check(self, df: DataFrame) -> None:
        """Raise if writing ``df`` would change the table's schema."""
        self._checked_columns(df)

    def overwrite(
        self,
        df: DataFrame,
        split_by: Column | None = None,
        allow_schema_change: bool = False,
    ) -> "Table":
        """Overwrite the table. ``split_by`` must give each row's partition as a non-null string."""
        columns = dict(df.dtypes) if allow_schema_change else self._checked_columns(df)
        partitions = (
            {FULL_TABLE_PART: self._write(df)}
            if split_by is None
            else self._split(df, split_by)
        )
        return self._publish(columns, partitions)

    def replace_parts(
        self, df: DataFrame, split_by: Column, partitions: Collection[str]
    ) -> "Table":
        """Overwrite only the given partitions, clearing any that have no rows in ``df``."""
        columns = self._checked_columns(df)
        if not self.is_split():
            raise ValueError(
                f"{self.folder.path} is not kept in parts that can be replaced"
            )
        written = (
            self._split(df.filter(split_by.isin(*partitions)), split_by)
            if partitions
            else {}
        )
        unchanged = {
            partition: folder
            for partition, folder in self.parts().items()
            if partition not in partitions
        }
        return self._publish(columns, unchanged | written)

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append rows. Reusing a batch ID replaces the earlier write, so retries are idempotent."""
        columns = self._checked_columns(df)
        subfolder = self._write(df)
        partition = subfolder if batch is None else batch_part(batch)
        return self._publish(columns, self.parts() | {partition: subfolder})

    def superseded(self) -> list[str]:
        """List directories and manifests no new reader needs, for a retention job to expire."""
        version = self.writes()
        active_folders = {
            subfolder.split("/")[0] for subfolder in self.parts().values()
        }
        stale_paths = [
            (self.folder / name).path
            for name in self.folder.glob("[0-9]*-*")
            if name not in active_folders and int(name.split("-")[0]) <= version
        ]
        return stale_paths + self._published.superseded()

    def _checked_columns(self, df: DataFrame) -> dict[str, str]:
        new_schema = dict(df.dtypes)
        stored_schema = self._published.latest().get("columns", new_schema)
        require_same_schema(self.folder.path, stored_schema, new_schema)
        return stored_schema

    def _new_subfolder(self) -> str:
        """Name the next write's directory. A random suffix avoids collisions with failed writes."""
        return f"{self.writes() + 1}-{uuid4().hex[:8]}"

    def _write(self, df: DataFrame) -> str:
        subfolder = self._new_subfolder()
        df.write.parquet((self.folder / subfolder).path)
        return subfolder

    def _split(self, df: DataFrame, split_by: Column) -> dict[str, str]:
        subfolder = self._new_subfolder()
        # Rebalance to write each small partition as one file and split large ones across tasks.
        partitioned_df = df.withColumn("part", split_by).hint("rebalance", "part")
        partitioned_df.write.parquet((self.folder / subfolder).path, partitionBy="part")
        return {
            unquote(path.split("=", 1)[1]): path
            for path in self.folder.glob(f"{subfolder}/part=*")
        }

    def _publish(self, columns: dict[str, str], partitions: dict[str, str]) -> "Table":
        self._published.record({"columns": columns, "parts": partitions})
        if self.view:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.view} AS {self._query(columns, partitions)}"
            )
        return self

    def _query(self, columns: dict[str, str], partitions: dict[str, str]) -> str:
        if not partitions:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {quoted(name)}"
                for name, dtype in columns.items()
            )
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        subfolders = ",".join(partitions.values())
        subfolder_glob = subfolders if len(partitions) == 1 else "{" + subfolders + "}"
        path = f"{escape_glob(self.folder.uri)}/{subfolder_glob}"
        return f"SELECT {', '.join(map(quoted, columns))} FROM parquet.{quoted(path)}"
