"""The text operators applied to whole tables: one (spark, folder) function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.collocations import collocations
from stationlens.llm.decontamination import benchmark_overlaps
from stationlens.llm.domain_score import domain_scores
from stationlens.llm.jaccard_join import jaccard_join
from stationlens.llm.line_dedup import drop_repeated_lines
from stationlens.llm.packing import pack
from stationlens.llm.token_shards import read_token_shards, write_token_shards
from stationlens.llm.toxicity import toxicity_score, train_toxicity
from stationlens.llm.url_filter import Rule, url_verdicts
from stationlens.llm.vector_search import nearest_vectors
from stationlens.llm.words import broadcast_if_small
from stationlens.session import scratch_path
from stationlens.sources.tables import read_table

HOST_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"),
              Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
              Rule("block", "net", "/fr/")]


def word_tokenizer() -> str:
    """Content of the word tokenizer's file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed fifth of the documents, kept away from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity_score(documents, train_toxicity(documents, labels))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return jaccard_join(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by host rules and then by vocabulary."""
    return url_verdicts(read_table(spark, folder, "pages"), HOST_RULES)


def repeated_passage_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and length of every document's text without the passages that an earlier place holds."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", F.md5("text").alias("digest"), F.length("text").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences, with a checksum instead of the token ids."""
    packed = pack(read_table(spark, folder, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the words in common."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def good_text_resemblance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled as good, against the whole corpus."""
    good = (read_table(spark, folder, "labels").where("quality = 1 and doc_id is not null")
            .select("doc_id", F.lit(True).alias("target")).distinct())
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return domain_scores(documents.join(broadcast_if_small(good, 2_000_000), "doc_id", "left"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and return a checksum of each one's ids as read back."""
    target = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), word_tokenizer(), target)
    return read_token_shards(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language's documents."""
    return collocations(read_table(spark, folder, "documents"))
