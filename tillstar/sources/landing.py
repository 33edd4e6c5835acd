"""The flat landing directory for incoming order files.

Names starting with a dot or an underscore are hidden, and subdirectories are not read. The
exception is a partition directory ``file_name=<encoded name>``, whose single file is read under
that name. This lets Spark itself write files, and preserves names that Hadoop would hide or reject.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstar.session import estimated_bytes, clone_session
from tillstar.sources.csv_files import CsvFiles, split_contents, split_large_files
from tillstar.sources.folder import Folder, escape_glob
from tillstar.sources.scratch import scratch_folder

# Files up to this size are read whole; larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark uses filters on file metadata to prune the file list before scheduling any tasks.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_SAFE_FILE_NAME_PATTERN = r"\A\p{Alnum}[\w ().,+-]*(?<!\._COPYING_)\z"


def _file_name(path_col: str) -> Column:
    # Names are URL-encoded twice: once on delivery and again as a partition value.
    encoded_name = F.nullif(
        F.regexp_extract(path_col, r"/file_name=([^/]+)(/[^/]+)?\z", 1), F.lit("")
    )
    base_name = F.substring_index(path_col, "/", -1)
    return F.coalesce(
        F.try_url_decode(F.try_url_decode(encoded_name)), base_name
    ).alias("file_name")


def _write_to_mount(files_df: DataFrame, folder: str) -> None:
    """Write files to a directory mounted on all executors. Task retries are idempotent."""

    def write_files(rows):
        from pathlib import Path
        from urllib.parse import quote
        from uuid import uuid4

        for name, is_safe_name, content in rows:
            temp_path = Path(folder, f".{uuid4().hex}")
            temp_path.write_bytes(content)
            encoded_name = quote(quote(name, safe=""))
            target_path = Path(
                folder, name if is_safe_name else f"file_name={encoded_name}/content"
            )
            target_path.parent.mkdir(exist_ok=True)
            temp_path.replace(target_path)

    output_df = files_df.select(
        "file_name",
        files_df.file_name.rlike(_SAFE_FILE_NAME_PATTERN),
        F.expr("binary(content)"),
    )
    output_df.foreachPartition(write_files)


class LandingFolder:
    """A landing directory, created if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path).create()
        self.whole_file_bytes = whole_file_bytes

    @classmethod
    def temporary(cls, spark: SparkSession) -> "LandingFolder":
        """Create an empty landing directory in the shared scratch space."""
        return cls(spark, scratch_folder(spark).path)

    def deliver(self, files_df: DataFrame) -> "LandingFolder":
        """Write each ``(file_name, content)`` row as a file from the executors.

        Each name is delivered once, and partially written files are never visible.
        """
        scheme, _, path = self.folder.uri.partition(":")
        if scheme == "file":
            _write_to_mount(files_df, path)
        else:
            encoded_df = files_df.select(
                F.url_encode("file_name").alias("file_name"), "content"
            )
            encoded_df.write.mode("append").partitionBy("file_name").text(
                self.folder.path
            )
        return self

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files that Spark scans skip."""
        paths_df = self.folder.list_into("[^._]*", scratch_folder(self.spark))
        return paths_df.filter(~paths_df.path.endswith("._COPYING_")).select(
            _file_name("path")
        )

    def listing(self) -> DataFrame:
        """Return all file names with ``modified_at`` and ``file_id``, both null for empty files.

        No files are opened.
        """
        # List names first, or a file arriving between the two listings would appear to be empty.
        names_df = self.names()
        metadata_df = self._scan(self._reading.read).select(
            _file_name("path"),
            F.col("modificationTime").alias("modified_at"),
            F.expr(_FILE_ID_EXPR).alias("file_id"),
        )
        return names_df.join(metadata_df, "file_name", "left")

    def read(self, file_ids: Collection[int] | None = None) -> CsvFiles:
        """Read non-empty files, optionally filtered by ``file_ids``. Other files are not opened."""
        files_df = self._scan(self._reading.read)
        total_bytes = estimated_bytes(files_df)
        if file_ids is not None:
            ids_sql = ", ".join(f"{file_id:d}L" for file_id in file_ids)
            files_df = files_df.filter(
                f"{_FILE_ID_EXPR} IN ({ids_sql})" if ids_sql else "false"
            )
        if total_bytes <= self.whole_file_bytes:
            return split_contents(self._whole(files_df))
        return self._split(self._whole(files_df), self._large(files_df))

    def watch(self, max_bytes_per_batch: int) -> DataFrame:
        """Return a stream of incoming files. Pass each micro-batch to ``split_batch``."""
        # By default, Spark would ignore a file that arrives with a week-old modification time.
        options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
        files_df = self._scan(self._reading.readStream.options(**options))
        return self._whole(files_df).unionByName(
            self._large(files_df), allowMissingColumns=True
        )

    def split_batch(self, batch_df: DataFrame) -> CsvFiles:
        """Split the files in a micro-batch from ``watch`` into headers and records."""
        return self._split(
            batch_df.filter("content IS NOT NULL"), batch_df.filter("content IS NULL")
        )

    @cached_property
    def _reading(self) -> SparkSession:
        """A session tuned for reading many small files.

        By default, Spark assigns only a few dozen files to a task no matter how small they are,
        and runs one listing task per file in a micro-batch.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        conf = {
            "spark.sql.files.openCostInBytes": "32k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
        }
        return clone_session(self.spark, conf)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Without recursive lookup, each file name containing a bracket duplicates its micro-batch.
        files_df = reader.load(
            escape_glob(self.folder.path),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        relative_path = F.substr("path", F.lit(len(self.folder.uri) + 1))
        return files_df.filter(relative_path.rlike(r"\A/?(file_name=[^/]+/)?[^/]+\z"))

    def _whole(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(files_df.length <= self.whole_file_bytes).select(
            files_df.path.alias("_source_file"),
            _file_name("path"),
            files_df.content.cast("string"),
        )

    def _large(self, files_df: DataFrame) -> DataFrame:
        large_files_df = files_df.filter(files_df.length > self.whole_file_bytes)
        return large_files_df.select(files_df.path.alias("_source_file"))

    def _split(self, small_files_df: DataFrame, large_files_df: DataFrame) -> CsvFiles:
        small_csv_files = split_contents(small_files_df)
        # Collects at most one path per `whole_file_bytes` of input, all already listed by Spark.
        paths = [path for (path,) in large_files_df.select("_source_file").collect()]
        if not paths:
            return small_csv_files
        df_pairs = zip(
            small_csv_files, split_large_files(small_files_df.sparkSession, paths)
        )
        return CsvFiles(
            *(
                small_df.unionByName(large_df.select("*", _file_name("_source_file")))
                for small_df, large_df in df_pairs
            )
        )
