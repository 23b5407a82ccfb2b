"""Aligned tokens and their link counts against a plain version that uses the tokenizers as they are."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from stratum.llm import queries, token_alignment

TEXTS = [
    "The cats' 42 naïve strawberries!", "the cats 42 the cats 42", None, "", " ", "  two  spaces \n\n and\tlines ", "Überraschung für Élodie 日本語 🙂🙂 \x00 <s> <0x41> </s>",
    "a ▁ here is changed by the second tokenizer", "a" * 3000, "<|endoftext|> is plain text", "The cats' 42 naïve strawberries!", "word " * 2000,
]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - shown))}
    documents = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            documents.append([])
            continue
        groups, left, right, a_end, b_end = [], [], [], 0, 0
        while a or b:
            if a_end <= b_end:
                a_end += len(a_bytes.pop(0))
                left.append(a.pop(0))
            else:
                b_end += len(b_bytes.pop(0))
                right.append(b.pop(0))
            if a_end == b_end:
                groups.append((left, right))
                left, right = [], []
        documents.append(groups)
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in documents]
    held = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    for groups, found in zip(documents, links):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), sum(found.values()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
            sum(n for (a, b), n in found.items() if held[a, b] == best[a]), sum(n * held[pair] for pair, n in found.items()),
        )


def test_query_matches_plain_alignment(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(4)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.aligned_tokens(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(plain_alignment(TEXTS))]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.aligned_tokens(spark, str(tmp_path)).count() == 0


def test_long_groups_count_alike(monkeypatch):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, 400), rng.integers(0, 9, 300)
    a_cuts, b_cuts = np.array([1, 90, 200, 400]), np.array([2, 3, 250, 300])
    whole = token_alignment._linked(a, b, a_cuts, b_cuts)
    for size in (1, 500, 10_000):
        monkeypatch.setattr(token_alignment, "_PAIRS_AT_ONCE", size)
        parts = token_alignment._linked(a, b, a_cuts, b_cuts)
        assert all((x == y).all() for x, y in zip(whole, parts))
    assert whole[1].sum() == (np.diff(a_cuts, prepend=0) * np.diff(b_cuts, prepend=0)).sum()
