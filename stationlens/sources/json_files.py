"""JSON record exports (open-data API downloads saved as files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str,
                      multiline: bool = True) -> DataFrame:
    """Read a JSON array of flat records (or JSON lines) with a declared schema.

    Text that does not fit a declared type becomes NULL rather than failing
    the row; numbers exported as text are read as text and parsed later.
    """
    return (spark.read.schema(schema).option("multiLine", "true" if multiline else "false")
            .option("mode", "PERMISSIVE").json(path))
