"""Removing passages that an earlier text already holds, line by line.

A line ends at a line break or the end of a sentence. Long sentences are also cut
within, before words that begin with certain letters, since extracted web text often
has few marks. Equal passages are thus cut at equal places. Every three lines in a row
form a window. A window that occurs more than once in the corpus stays where it
stands first (smallest doc_id, then position); at every later place its three lines
go. Overlapping windows thus remove whole passages, while one repeated sentence stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.words import stored

WINDOW = 3
LONG_SENTENCE = 120          # bytes
HOT_SHARE = 2000             # a window with over 1/2000 of all places is joined apart
BROADCAST_STRETCHES = 1_000_000
_CUT = "\x01"
_ENDS = [". ", "! ", "? ", "。", "！", "？", "\n"]
_WITHIN = [" a", " b", " c", " α", " κ", " в", " п"]     # cuts long sentences


def _lines(text: F.Column, for_comparison: bool = False) -> F.Column:
    """The text's lines, each with the white space that ends it; for comparison a line break is a space.

    Cuts are marked by plain replacements, which cost far less than a regular expression.
    """
    for end in _ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + _CUT))
    text = F.replace(text, F.lit(f"{_CUT}\n"), F.lit("\n"))          # empty lines belong to the one before
    if for_comparison:
        text = F.replace(text, F.lit("\n"), F.lit(" "))

    def parts(sentence: F.Column) -> F.Column:
        cut = sentence
        for start in _WITHIN:
            cut = F.replace(cut, F.lit(start), F.lit(f" {_CUT}{start[1:]}"))
        return F.when(F.octet_length(sentence) > LONG_SENTENCE, F.split(cut, _CUT)).otherwise(F.array(sentence))

    return F.flatten(F.transform(F.split(text, _CUT), parts))


def _windows(documents: DataFrame) -> DataFrame:
    """(doc_id, at, hash) of every window; how its lines end does not matter."""
    hashes = documents.where("text is not null").select("doc_id", F.transform(
        _lines(F.col("text"), for_comparison=True), lambda line: F.xxhash64(F.rtrim(line))).alias("lines"))
    last = F.size("lines") - WINDOW - (F.element_at("lines", -1) == F.xxhash64(F.lit(""))).cast("int")
    # Short texts give null, hence no rows; a filter would be moved ahead and cut every text twice.
    return hashes.select("doc_id", F.posexplode(F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get("lines", i + k) for k in range(WINDOW)])))).alias("at", "hash"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(doc_id, stretches): the lines that later occurrences cover, merged, as first and last line from 1."""
    windows = stored(_windows(documents.where("doc_id is not null")), "line-windows")
    repeated = stored(windows.groupBy("hash").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "at")).alias("first")).where("places > 1"),
        "repeated-windows")
    # Few windows can have a large share of all places; they are joined without moving those to one task.
    hot = F.col("places") > windows.count() / HOT_SHARE
    is_later = F.struct("doc_id", "at") > F.col("first")
    common = F.broadcast(repeated.where(hot).select("hash", "first"))
    later = (windows.join(common, "hash").where(is_later).select("doc_id", "at").unionAll(
        windows.join(common, "hash", "left_anti").join(repeated.where(~hot).select("hash", "first"), "hash")
        .where(is_later).select("doc_id", "at")))
    in_order = Window.partitionBy("doc_id").orderBy("at")
    gap = F.col("at") - F.lag("at").over(in_order)
    merged = (later.withColumn("begins", (F.coalesce(gap, F.lit(WINDOW + 1)) > WINDOW).cast("int"))
              .withColumn("stretch", F.sum("begins").over(in_order)).groupBy("doc_id", "stretch")
              .agg((F.min("at") + 1).alias("first"), (F.max("at") + WINDOW).alias("last")))
    return merged.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("stretches"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all other columns stay.

    Null texts, texts under three lines and rows without a doc_id stay as they are.
    Of equal texts the first is kept and the others become empty. Rows that share
    a doc_id are treated as one text that is stored several times. The control
    character U+0001 vanishes from texts with repeated lines.
    """
    found = stored(repeated_stretches(documents), "repeated-stretches")
    if found.agg(F.coalesce(F.sum(F.size("stretches")), F.lit(0))).first()[0] <= BROADCAST_STRETCHES:
        found = F.broadcast(found)
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    joined = documents.select(F.col("doc_id").alias("id"), "text", whole).join(
        found.withColumnRenamed("doc_id", "id"), "id", "left")
    lines = joined.withColumn("lines", F.when(F.col("stretches").isNotNull(), _lines(F.col("text"))))
    # What is kept lies before each stretch, and behind the last.
    end = F.size("lines") + 1
    ends = lines.withColumn("stretches", F.concat("stretches", F.array(F.struct(end.alias("first"), end.alias("last")))))

    def before(stretch: F.Column, i: F.Column) -> F.Column:
        start = F.when(i == 0, 1).otherwise(F.get("stretches", i - 1)["last"] + 1)
        return F.array_join(F.slice("lines", start, stretch["first"] - start), "")

    # Through explode, a later filter on the text sees the result instead of cutting every text again.
    kept = F.explode(F.array(F.coalesce(F.array_join(F.transform("stretches", before), ""), F.col("text"))))
    return ends.select(*[(kept if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
