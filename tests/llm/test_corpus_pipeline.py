"""Stages of the corpus pipeline on small made-up documents."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline

# names that operators use for their own columns
EXTRA = ["kept", "score", "row_number", "n_bytes", "n_removed", "has_text", "others", "component_id", "ids", "label with spaces"]
PASSAGE = "these many words stand here again and again in just the same order as before"
ITEM = "A train leaves the old station with 12 kg of coal and drives 30 miles before Anna adds 12 kg more to the fire"


def documents(spark, texts):
    """Rows of (doc_id, text) with the columns of documents and others of awkward names, all telling the row."""
    rows = [(i, t, "en", f"row {n}", None if t is None else len(t), *[f"{c} {n}" for c in EXTRA]) for n, (i, t) in enumerate(texts)]
    extra = ", ".join(f"`{c}` string" for c in EXTRA)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")


def kept_rows(stage, spark, docs, folder=""):
    """What a stage keeps, as row number -> text; all other columns must come back as they were."""
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    found = {}
    for row in left.collect():
        number = int(row["source"].split()[1])
        assert number not in found and [row[c] for c in EXTRA] == [f"{c} {number}" for c in EXTRA]
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        found[number] = row["text"]
    return found


@pytest.fixture
def folder(spark, tmp_path):
    """A corpus folder: good documents are plain sentences, others are noise."""
    rng = random.Random(1)
    words = "the river rose over night and people went down to see what it had left on the old stone bridge".split()
    good = [" ".join(rng.choices(words, k=40)).capitalize() + "." for _ in range(150)]
    noise = ["$$$ " + "".join(rng.choices("#%$!<>{}|0123456789", k=200)) for _ in range(150)]
    texts = [(i, t) for i, t in enumerate(good + noise)] + [(400, None), (401, ""), (402, f"{good[3]} {ITEM}")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_near_copies_keep_one_row(spark):
    docs = documents(spark, [(1, f"start {PASSAGE}"), (2, f"{PASSAGE} north wind"), (2, f"{PASSAGE} north wind"), (2, f"other things first, then {PASSAGE} and the rest"), (3, None), (None, "no id here"), (4, "")])
    assert sorted(kept_rows(corpus_pipeline.near_dedup, spark, docs)) in ([0, 1, 3, 4, 5, 6], [0, 2, 3, 4, 5, 6])


def test_repeated_passages_are_cut_by_whole_characters(spark):
    odd = "é" * 40
    texts = [(1, f"start {PASSAGE}"), (2, f"{PASSAGE} north wind"), (2, f"other � first, then {PASSAGE} and �"), (3, None), (None, PASSAGE), (4, PASSAGE), (5, "x" + odd), (6, "è" + odd + "è"), (7, "")]
    found = kept_rows(corpus_pipeline.repeated_passages, spark, documents(spark, texts))
    # the last "è" begins with the byte that "é" begins with, so it goes with what repeats
    assert found == {0: texts[0][1], 1: " north wind", 2: "other � first, then and �", 3: None, 4: PASSAGE, 6: texts[6][1], 7: "è", 8: ""}


def test_noise_and_benchmark_items_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = kept_rows(corpus_pipeline.quality_classifier, spark, docs, folder)
    assert set(range(150)) <= set(good) and not set(range(150, 300)) & set(good)
    clean = kept_rows(corpus_pipeline.benchmark_decontamination, spark, docs, folder)
    assert set(clean) == set(range(302))


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_the_whole_run_packs_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {*range(150), 400, 401} and len({r.doc_id for r in rows}) > 100
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert [offset for offset, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
