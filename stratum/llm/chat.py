"""Reply trees as chat transcripts, with the assistant's words marked for the loss.

Messages point at the message they answer.  Paths from the root to every leaf
are found by joining the reply links with themselves, each round doubling the
distance they span; paths are ranked by score and each is written as one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import stored

# Marks of turns, here and in other common chat templates: none may appear inside a text.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
TURN_START, HEADER_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    """Double every backslash, then put one into each control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    # a single backslash there can only be one that was put in
    for control in CONTROLS:
        text = F.replace(text, F.lit(control[0] + "\\" + control[1:]), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root: ``tree_id, leaf_id, message_id, height``.

    ``height`` counts replies up from the leaf.  A message whose parent is
    missing is a root; messages whose replies run in a circle are on no path.
    """
    links = messages.select("tree_id", "message_id", "parent_id")
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    links = links.join(known, ["tree_id", "parent_id"], "left").select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"))
    jumps = [stored(links, "replies")]
    living, before = jumps[0].where("up is not null").count(), -1
    while living and living != before:
        last = jumps[-1]
        further = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("above"))
        jumps.append(stored(last.join(further, ["tree_id", "up"], "left").select("tree_id", "message_id", F.col("above").alias("up")), "replies"))
        before, living = living, jumps[-1].where("up is not null").count()
    circling = jumps[-1].where("up is not null").select("tree_id", "message_id")
    parents = jumps[0].where("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = jumps[0].select("tree_id", "message_id").join(parents, ["tree_id", "message_id"], "left_anti").join(circling, ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("height"))
    for power in reversed(range(len(jumps) - 1)):
        above = jumps[power].where("up is not null")
        step = F.struct(F.col("up").alias("message_id"), (F.col("height") + 2**power).alias("height"))
        here = F.struct("message_id", "height")
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, step))
        paths = paths.join(above, ["tree_id", "message_id"], "left").select("tree_id", "leaf_id", F.inline(both))
    return paths


def format_replies(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation per root-to-leaf path: ``tree_id, leaf_id, rank, path_score, formatted, loss_spans``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; ids
    are unique within a tree.  Branches of a tree are ranked by the mean score
    of their messages, ties by the smaller leaf, and the ``best`` are kept, all
    by default.  Null roles and texts are empty, null scores 0; messages with a
    null tree or id are left out, other columns ignored.  ``loss_spans`` gives
    start and length, in characters of ``formatted``, of each assistant text.
    """
    messages = stored(messages.where("tree_id is not null and message_id is not null").select(
        "tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    paths = stored(reply_paths(messages), "paths")
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("path_score"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id")))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    turn = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(HEADER_END), escape(F.col("text")), F.lit(TURN_END))
    turns = messages.select("tree_id", "message_id", turn.alias("turn"), F.length(escape(F.col("text"))).alias("size"), (F.col("role") == "assistant").alias("learned"))
    rows = paths.join(ranked, ["tree_id", "leaf_id"]).join(turns, ["tree_id", "message_id"])
    turn_list = F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("order"), "turn", "size", "learned")))
    chats = rows.groupBy("tree_id", "leaf_id", "rank", "path_score").agg(turn_list.alias("turns"))
    chats = chats.withColumn("formatted", F.concat_ws("", F.transform("turns", lambda t: t["turn"])))
    # walk the turns once, keeping where the next one starts
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        end = state["end"] + F.length(t["turn"])
        span = F.struct((end - len(TURN_END) - t["size"]).alias("start"), t["size"].alias("length"))
        return F.struct(end.alias("end"), F.when(t["learned"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return chats.select("tree_id", "leaf_id", "rank", "path_score", "formatted", F.aggregate("turns", start, add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns written into a conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    header = len(TURN_START) + 1

    def turn(t: Column) -> Column:
        at = F.position(F.lit(HEADER_END), t)
        return F.struct(unescape(F.substring(t, F.lit(header), at - header)).alias("role"), unescape(F.substring(t, at + len(HEADER_END), F.length(t))).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The assistant's texts, one after the other, read back from under the loss spans."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))))
