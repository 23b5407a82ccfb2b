"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, docs, folder of corpus tables) and returns what is left
of ``docs`` with the same columns; the last returns the packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import queries
from stratum.llm.decontamination import decontaminate
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.packing import pack
from stratum.llm.quality import score_quality
from stratum.llm.repeats import remove_repeats
from stratum.llm.tables import stored
from stratum.llm.token_pieces import token_pieces

LEAST_QUALITY = 0.3


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all columns but the text in one, ``others``, so that no name meets an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of :func:`_packed` as columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that don't look like the trusted ones."""
    scored = score_quality(_packed(docs), queries.quality_model(spark, sf_dir))
    return _unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; rows that share an id are told apart."""
    # stored, as a row's number must not change between readings
    rows = stored(_packed(docs).withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", "doc_id"), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row_number")
    return _unpacked(rows.join(kept, "row_number", "left_semi"), docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    rows = _packed(docs).withColumn("has_text", F.col("text").isNotNull())
    left = remove_repeats(rows, carried=["others", "has_text"], whole_characters=True)
    left = left.withColumn("text", F.when(F.col("has_text"), F.col("kept").cast("string")))
    left = _unpacked(left.where((F.col("n_removed") == 0) | (F.trim("text") != "")), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also with other values."""
    return decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, and their places in sequences of 4096 ids."""
    pieces = token_pieces(docs, queries.default_tokenizer())
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    # lengths alone are packed; the ids join their places afterwards, merged at every size
    places = pack(pieces.select("number", "length"), 4096).drop("length")
    return pieces.join(places.hint("merge"), "number").drop("number")


STAGES = [
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("repeated_passages", repeated_passages),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
