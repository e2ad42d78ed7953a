"""File-based source that reads each table from a file or directory named ``<table>.<format>``."""

from pyspark.sql import DataFrame, SparkSession

from rolebook.schemas import SCHEMAS, check_schema
from rolebook.sources.base import Source

FORMATS = ("parquet", "orc")

Extracts = str | Source


class FolderSource(Source):
    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(
                f"cannot read {file_format!r} extracts; choose from {', '.join(FORMATS)}"
            )
        super().__init__(spark)
        self._folder, self._format = folder, file_format

    def _open(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.{self._format}"
        # Validate the file schema first: given an explicit schema, Spark silently fills missing columns with nulls.
        check_schema(name, self.spark.read.load(path, self._format).schema)
        return self.spark.read.load(path, self._format, SCHEMAS[name])


def open_source(spark: SparkSession, extracts: Extracts) -> Source:
    """Return ``extracts`` if it is already a source; otherwise open it as a directory of Parquet extracts."""
    return extracts if isinstance(extracts, Source) else FolderSource(spark, extracts)
