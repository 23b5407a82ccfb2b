"""The corpus operators applied to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.centroids import cluster_vectors
from stratum.llm.chat import format_replies, learned_text, read_turns
from stratum.llm.decontamination import benchmark_leaks
from stratum.llm.html_text import extract_main_text
from stratum.llm.licenses import NOTICE, file_licences
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.packing import pack
from stratum.llm.personal_data import find_personal_data
from stratum.llm.quality import QualityModel, learn_quality, score_quality
from stratum.llm.repeats import remove_repeats
from stratum.llm.token_alignment import align_tokens, count_links
from stratum.llm.token_pieces import token_pieces
from stratum.llm.top_k import top_k
from stratum.llm.toxicity import learn_severity, score_severity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies by four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=4)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 50-byte strings of earlier documents are gone."""
    left = remove_repeats(table(spark, folder, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file or default_tokenizer(), 4096)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, on components in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Learned from labelled good documents and all others of the learning part, four fifths of all ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text").where(~held_out())
    return learn_quality(docs, table(spark, folder, "labels").where("quality = 1"))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the ids is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leak_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, as they stand or with other values."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    found = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """One transcript per conversation of ``conv_id, turn, role, text``, and digests of what reads back from it.

    Each turn answers the one before it; repeated turn numbers follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = turns.withColumn("message_id", F.row_number().over(order).cast("long"))
    messages = messages.select(F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
    chats = format_replies(messages, best=1)
    read = read_turns(F.col("formatted"))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    spoken = F.concat_ws("", F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return chats.select(
        F.col("tree_id").alias("conv_id"),
        F.size(read).cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def severity_grades(spark: SparkSession, folder: str, graded: DataFrame) -> DataFrame:
    """Every document's expected toxicity grade, learned from ``graded`` ones."""
    return score_severity(table(spark, folder, "documents"), learn_severity(graded))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document's text, as the document's own notices give it.

    Each document is a folder of its own.  If it speaks of licensing, it is the
    licence file there, and its paragraphs without a notice inherit from it.
    """
    docs = table(spark, folder, "documents")
    home = F.concat_ws("/", "source", "lang", F.concat(F.lit("text-"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    unmarked = F.filter(F.split("text", r"\n[^\S\n]*\n"), lambda part: ~part.rlike(NOTICE))
    body = F.struct(F.concat(home, F.lit("/body")).alias("path"), F.when(F.col("text").rlike(NOTICE), F.array_join(unmarked, "\n\n")).otherwise(F.col("text")).alias("text"))
    notice = F.struct(F.concat(home, F.lit("/LICENSE")).alias("path"), F.col("text"))
    files = docs.select(F.inline(F.when(F.col("text").rlike(NOTICE), F.array(body, notice)).otherwise(F.array(body))))
    found = file_licences(files).where(F.col("path").endswith("/body"))
    found = found.withColumn("path", F.regexp_replace("path", "/body$", ""))
    return found.select(F.regexp_extract("path", r"text-(-?\d*)$", 1).try_cast("long").alias("doc_id"), "*")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place among sixteen clusters, on components in steps of 1/64."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("vector"))
    members, clusters = cluster_vectors(vectors, clusters=16, rounds=3, dimensions=64)
    clusters = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    members = members.join(F.broadcast(clusters), "cluster")  # sixteen rows
    return members.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    written = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in written),
        F.sha2(listed(of(*written)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How two tokenizers' ids line up in every document, and how common their links are in all."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
