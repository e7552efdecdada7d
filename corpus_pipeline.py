"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` stores
every result as Parquet in the shared checkpoint folder and hands the stored copy on.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.decontamination import drop_contaminated
from stationlens.llm.jaccard_join import jaccard_join
from stationlens.llm.line_dedup import drop_repeated_lines
from stationlens.llm.packing import pack
from stationlens.llm.queries import held_out, word_tokenizer
from stationlens.llm.toxicity import toxicity_score, train_toxicity
from stationlens.llm.words import broadcast_if_small
from stationlens.session import scratch_path
from stationlens.sources.tables import read_table


def _columns(docs: DataFrame) -> list[F.Column]:
    """All columns, whatever their names."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity_score(docs, train_toxicity(docs, labels)) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the text.

    A document of which nothing is left goes; one that was blank before stays.
    """
    had_words = F.coalesce(F.trim("text") != "", F.lit(False))
    whole = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(_columns(docs))])
    cut = drop_repeated_lines(docs.select("doc_id", "text", had_words.alias("had_words"), whole.alias("row")))
    kept = cut.where(~F.col("had_words") | (F.trim("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[changed.get(c, F.col(f"row.c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, with the smallest doc_id, of each class of near duplicates."""
    others = jaccard_join(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(broadcast_if_small(others, 1_000_000), "doc_id", "left_anti").select(*_columns(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack(docs, word_tokenizer())


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_passages),
          ("near duplicates", keep_one_of_each_class), ("decontamination", drop_leaks),
          ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
