"""Managed Spark catalog tables, for tools that read a table's directory directly."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.sources.folder import escape_glob
from tillstar.sources.tables import require_same_schema


class CatalogTable:
    """A catalog table written with ``DataFrameWriter`` in any format that the session supports.

    Overwrite atomicity depends on the format: with plain files, readers can see partial writes.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self.table_format = table_format

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table's current rows, including those from other writers."""
        return self.spark.table(self.name)

    def check(self, df: DataFrame) -> None:
        """Raise if writing ``df`` would change the table's schema."""
        if self.exists():
            require_same_schema(self.name, dict(self.read().dtypes), dict(df.dtypes))

    def overwrite(
        self, df: DataFrame, split_by: Column | None = None
    ) -> "CatalogTable":
        """Overwrite the table and its data files, clustering rows by ``split_by`` if given."""
        self.check(df)
        if split_by is not None:
            df = df.withColumn("part", split_by).hint("rebalance", "part").drop("part")
        if self.exists() and self.stored_format() == self.table_format.lower():
            # Avoid dropping the table, so grants are preserved and a failed write can be retried.
            df.to(self.read().schema).write.insertInto(self.name, overwrite=True)
        else:
            df.write.saveAsTable(self.name, self.table_format, "overwrite")
        return self

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(
            self.spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [self.name]).collect()
        )

    def set_property(self, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        statement = (
            "ALTER TABLE IDENTIFIER({table}) SET TBLPROPERTIES ({key} = {value})"
        )
        self.spark.sql(statement, table=self.name, key=key, value=value)

    def stored_format(self) -> str:
        """Return the table format reported by the catalog, in lowercase."""
        return self._details().get("Provider", "").lower()

    def stored_rows(self) -> DataFrame:
        """Read all data files at the table's location, as a tool without catalog access would."""
        details = self._details()
        location = escape_glob(details["Location"])
        return self.spark.read.load(location, details["Provider"], self.read().schema)

    def _details(self) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}
