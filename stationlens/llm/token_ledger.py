"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Each batch of changes is summed into signed deltas and stored once under its batch
id. Totals are the sum of all stored deltas, so a deleted text subtracts what its
insertion added. A batch becomes visible by one small record that can be created
only once: repeating a batch, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.packing import shared_encoder
from stationlens.session import ship_package

KEYS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, tokenizer string, texts bigint, tokens bigint"


def token_count(documents: DataFrame, tokenizer_json: str) -> Column:
    """A column with the number of tokens of ``documents.text``; 0 for null and empty texts."""
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(content.value)
        for texts in batches:
            counts = [n for _, n in encoder.encode_all(pa.array(texts, pa.large_string(), from_pandas=True))]
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(documents["text"])


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Sum changes (action, source, lang, tokenizer, tokens, old_tokens) to signed deltas.

    ``insert`` adds a text and its tokens, ``delete`` takes them away and ``revise``
    replaces old_tokens by tokens. Null counts are 0 and null keys a group of
    their own; rows with another or no action change nothing. Repeated rows
    count each time.
    """
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    action = F.col("action")
    return (changes.where(action.isin("insert", "delete", "revise")).groupBy(*KEYS).agg(
        F.sum(F.when(action == "insert", 1).when(action == "delete", -1).otherwise(0)).alias("texts"),
        F.sum(F.when(action == "insert", tokens).when(action == "delete", -tokens)
              .otherwise(tokens - old)).alias("tokens")))


class TokenLedger:
    """The deltas stored below one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Store a batch of changes; False, and no effect, if it was stored before."""
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(f"batch id {batch_id!r} may hold letters, digits, _ and - only")
        files, record = self._path(f"commits/{batch_id}")
        if files.exists(record):
            return False
        attempt = f"{batch_id}.{uuid.uuid4().hex}"
        signed_deltas(changes).write.parquet(f"{self.folder}/deltas/{attempt}")
        _, ready = self._path(f"ready/{attempt}")
        out = files.create(ready, False)
        out.write(bytearray(attempt.encode()))
        out.close()
        files.mkdirs(record.getParent())
        # A rename is atomic and fails if another writer has committed the batch.
        return bool(not files.exists(record) and files.rename(ready, record))

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, texts, tokens) over all stored batches; emptied groups go."""
        files, commits = self._path("commits")
        if not files.exists(commits):
            return self.spark.createDataFrame([], _SCHEMA)
        attempts = [r[0] for r in self.spark.read.text(f"{self.folder}/commits").collect()]
        stored = self.spark.read.schema(_SCHEMA).parquet(*[f"{self.folder}/deltas/{a}" for a in attempts])
        return (stored.groupBy(*KEYS).agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens"))
                .where("texts <> 0 or tokens <> 0"))
