"""Scratch lakehouses for running a job in isolation against an export folder.

The functions in this package that take `(spark, folder)` use them to run a job end to end
and return its stored output. The export folder is never modified.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tillstar.sources.extracts import get_extract
from tillstar.storage.lakehouse import BRONZE, Lakehouse


def create_scratch_lakehouse(
    spark: SparkSession, folder: str, bronze_tables: Iterable[str]
) -> Lakehouse:
    """Create a scratch lakehouse and mount the exported `bronze_tables` so they can be read by name."""
    lakehouse = Lakehouse.scratch(spark)
    for name in bronze_tables:
        extract = get_extract(folder, name)
        lakehouse.mount(BRONZE, name, extract.path, extract.columns)
    return lakehouse
