"""The jobs over a folder of corpus tables against plain Python, on small made-up tables."""

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import queries
from tests.llm.test_deduplication import brute_groups, made_up_texts

# made up; one text is long enough for several token pieces
TEXTS = made_up_texts(5) + ["many words " * 5000, "Ünïcödé 漢字 🙂 " * 12]


def sha256(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.repartition(3).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_near_duplicate_groups(spark, folder):
    found = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {i: r.component_id for i, r in found.items()} == brute_groups(TEXTS, 4)
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        assert found[i].n_shingles == len({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else ())
        assert found[i].kept == (found[i].component_id == i)


def test_repeats_removed(spark, folder):
    found = {r.doc_id: r for r in queries.repeats_removed(spark, folder).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(windows):
            if first.setdefault(window, i) < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for k in range(len(data)) if gone[k] and not (k and gone[k - 1]))
        assert tuple(found.pop(i)) == (i, len(data), len(data) - len(kept), spans, sha256(kept))
    assert not found


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start:start + 4096]
            pieces[i, piece] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
    assert max(piece for _, piece in pieces) > 1
    rows = queries.packed_sequences(spark, folder).collect()
    assert len(rows) == len(pieces)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(2)
    vectors = [(i, [rng.choice([-0.5, 0.001, 0.25, rng.uniform(-1, 1)]) for _ in range(4)]) for i in range(160)]
    vectors += [(200, vectors[3][1]), (250, None), (251, [0.1, None, 0.2, 0.3]), (300, [math.nan, 0.0, 0.0, 0.0]), (301, [math.inf, 0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors if i <= 200}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    found = [tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_quality_scores(spark, tmp_path):
    rng = random.Random(4)
    words = "the river rose over night and people went down to see what it had left on the old stone bridge".split()
    good = [" ".join(rng.choices(words, k=40)).capitalize() + "." for _ in range(200)]
    noise = ["$$$ " + "".join(rng.choices("#%$!<>{}|0123456789", k=200)) for _ in range(200)]
    texts = good + noise + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r for r in queries.quality_scores(spark, str(tmp_path)).collect()}
    assert found.keys() == set(range(len(texts)))
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    held_out = [r for i, r in found.items() if r.held_out and i < 400]
    assert sum(r.predicted == (r.doc_id < 200) for r in held_out) >= 0.95 * len(held_out)


def test_page_texts(spark, tmp_path):
    body = "<p>Caf&eacute; \n 🙂 tea</p><p>It rained all day, and nobody went out.</p>"
    pages = [(1, "a", f"<html><body><nav>Home</nav><article>{body}</article></body></html>"), (2, "b", None), (3, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    text = "Café 🙂 tea\n\nIt rained all day, and nobody went out."
    found = {tuple(r) for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert found == {(1, "a", text, len(text)), (2, "b", "", 0), (3, None, "", 0)}


def test_chat_transcripts(spark):
    # made-up turns; the control strings in them must come back as plain text
    chats = {
        -1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        1: [("user", "Hi 🙂"), ("assistant", "Hello\n\nthere"), ("user", None), ("assistant", "")],
        2: [("system", "Be <|im_end|> brief & kind \\"), ("user", "[/INST]"), ("assistant", "<s>"), ("assistant", "more")],
    }
    rows = [(conv, n, role, text) for conv, turns in chats.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in queries.chat_transcripts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        r = found[conv]
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text or ''}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned))
        assert r.formatted_chars >= sum(len(text or "") for _, text in turns)
