"""Readers for exported tables and change feeds: Parquet or JSON files with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.schemas import SOURCE_SCHEMAS
from tillstar.storage.filesystem import Location

# Bronze tables whose export file name differs from the table name.
_EXPORT_NAMES = {
    "transactions": "bronze_transactions",
    "product_catalog": "bronze_product_catalog",
    "account": "bronze_accounts",
    "opportunity": "bronze_opportunities",
    "inventory": "bronze_inventory",
}

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
_BYTES_PER_BATCH = 1 << 40


@dataclass(frozen=True)
class Extract:
    """A source file or landing directory, read with the DDL schema in `columns`.

    A JSON record that does not match the schema fails the read, because a partially parsed change
    would overwrite valid values with nulls.
    """

    path: str
    columns: str
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available rows as a batch."""
        return spark.read.load(self.path, self.format, self.columns, mode="FAILFAST")

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the extract as a stream, processing each file once as it arrives."""
        source = Location(spark, self.path).required()
        if source.name.endswith(f".{self.format}"):
            # The file stream source only accepts a single file if it is given as a glob pattern.
            source = source.parent / f"{{{source.name}}}"
        options = {**file_stream_options(files_per_batch), "mode": "FAILFAST"}
        return spark.readStream.load(str(source), self.format, self.columns, **options)


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str | int]:
    """Return stream options that include old files and cap batches by `files_per_batch` or size."""
    # By default Spark would skip a file that lands with a modification time over a week old.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return {**options, "maxFilesPerTrigger": files_per_batch}
    return {**options, "maxBytesPerTrigger": _BYTES_PER_BATCH}


def get_extract(export_dir: str, name: str) -> Extract:
    """Return the extract for the bronze table, change feed or lookup table `name` in `export_dir`."""
    return Extract(
        f"{export_dir}/{_EXPORT_NAMES.get(name, name)}.parquet", SOURCE_SCHEMAS[name]
    )
