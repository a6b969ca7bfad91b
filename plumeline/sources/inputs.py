"""Readers for a monitoring network's input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from plumeline.schemas import INPUT_TABLES
from plumeline.sources.files import Folder
from plumeline.sources.warehouse import Warehouse

# Reader options per file format. In PERMISSIVE mode, a malformed JSON line affects only that row.
_FORMATS = {"parquet": {}, "json": {"timeZone": "UTC", "mode": "PERMISSIVE"}}


class Inputs:
    """A folder in which each table is ``<name>.parquet``, ``<name>.json`` or a warehouse table.

    Parquet and JSON tables can be a single file or a folder of files. JSON is newline-delimited.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def read(self, name: str) -> DataFrame:
        file_format = self._format_of(name)
        if file_format is None:
            return Warehouse(self.spark, self.path).read(name)
        path = f"{self.path}/{name}.{file_format}"
        return self.spark.read.load(
            path, file_format, INPUT_TABLES[name], **_FORMATS[file_format]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the files of an append-only table, oldest first.

        Without ``files_per_batch``, each micro-batch reads all available new files. Rows of a
        warehouse table are redelivered after compaction; all live tables tolerate these duplicates.
        """
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        file_format = self._format_of(name)
        if file_format is None:
            return reader.parquet(
                Warehouse(self.spark, self.path).table(name).file_pattern()
            )
        file_name = f"{name}.{file_format}"
        # The streaming file source accepts a folder or a glob, but not a plain file path.
        pattern = f"{{{file_name}}}" if self._folder.is_file(file_name) else file_name
        return reader.load(
            f"{self.path}/{pattern}", file_format, **_FORMATS[file_format]
        )

    def _format_of(self, name: str) -> str | None:
        return next(
            (fmt for fmt in _FORMATS if self._folder.exists(f"{name}.{fmt}")), None
        )
