"""Headered CSV output and input.

Writes never touch earlier output: every write goes to a new attempt folder and
is published by adding a small commit record once Spark's job commit has
succeeded. Readers follow the newest commit, so a run stopped half way leaves
nothing a reader can see, and a rerun simply publishes a newer attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that pandas-style CSV readers treat as missing; after a scan these
# become NULL in every column.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
             "nan", "null"]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, out_dir: str) -> str:
    """Write ``df`` as a headered CSV folder below ``out_dir`` and publish it.

    Returns the folder holding the part files. Earlier attempts stay in place
    but are superseded; only committed attempts are ever read.
    """
    return _publish(df, out_dir, "csv", _CSV_OPTIONS)


def write_table(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as Parquet below ``out_dir``, publish it like ``write_csv``, and read it back."""
    return df.sparkSession.read.parquet(_publish(df, out_dir, "parquet", {}))


def replace_rows(rows: DataFrame, out_dir: str, column: str, value: str) -> DataFrame:
    """Put ``rows`` in place of those whose ``column`` equals ``value`` in the table last published below ``out_dir``.

    All other rows stay as they are, nulls and duplicates included. Readers see the
    earlier table until the new one is complete, and repeating the call changes
    nothing. Only one run may write to ``out_dir`` at a time.
    """
    spark = rows.sparkSession
    table = spark.read.parquet(latest_folder(spark, out_dir))
    kept = table.where(~F.col(column).eqNullSafe(value))
    return write_table(kept.unionByName(rows.select(*table.columns)), out_dir)


def _publish(df: DataFrame, out_dir: str, kind: str, options: dict[str, str]) -> str:
    out_dir = out_dir.rstrip("/")
    attempt = f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{out_dir}/{attempt}"
    df.write.options(**options).mode("errorifexists").format(kind).save(target)
    spark = df.sparkSession
    record = spark.createDataFrame([(attempt,)], "attempt string")
    record.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/_commits/{attempt}")
    return target


def latest_folder(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest committed write below ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    commits = spark.read.text(f"{out_dir}/_commits/*").agg(F.max("value")).first()[0]
    if commits is None:
        raise FileNotFoundError(f"no committed CSV output below {out_dir}")
    return f"{out_dir}/{commits}"


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_tokens: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Read a headered CSV with a declared schema.

    Every column is scanned as text, NA-like tokens become NULL, and values are
    then converted to the declared types leniently (unparseable text -> NULL),
    so one bad cell never drops or corrupts its row.
    """
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                for f in schema.fields])
    raw = (spark.read.options(**_CSV_OPTIONS)
           .option("multiLine", "true" if multiline else "false")
           .option("mode", "PERMISSIVE")
           .schema(text_schema).csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        cleaned = F.when(~c.isin(tokens), c)
        if not isinstance(field.dataType, T.StringType):
            cleaned = cleaned.try_cast(field.dataType)
        cols.append(cleaned.alias(field.name))
    return raw.select(*cols)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw line (header, blanks and comments included), unparsed."""
    return spark.read.text(path)
