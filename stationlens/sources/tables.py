"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``base_dir`` with its declared schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by Catalyst, so callers select only what they use.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def files_state(spark: SparkSession, base_dir: str, names: list[str]) -> int:
    """A number that changes when files of these tables are added, removed or rewritten.

    Only names, sizes and times are listed; no content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(base_dir, n) for n in names]).select("path", "modificationTime", "length"))
    return files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()[0]
