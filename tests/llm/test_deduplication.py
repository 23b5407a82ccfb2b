"""Near copies, repeated passages and suffix arrays against brute force on small made-up texts."""

import random

import pytest

from stratum.llm.components import components
from stratum.llm.near_duplicates import near_duplicates
from stratum.llm.repeats import remove_repeats
from stratum.llm.suffix_array import suffix_array


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=25))
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two"]
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(20, 90))
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 3)):  # near copies
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        if rng.random() < 0.4:
            texts.append(f"{' '.join(own[:9])} {passage}, {' '.join(own[9:20])}")
    return texts + ["ab" * 200, "ba" * 90]


def brute_groups(texts: list[str | None], words: int) -> dict[int, int]:
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    return dict(enumerate(group))


@pytest.mark.parametrize("node_rows", [4096, 4])
def test_near_copies_match_all_pairs(spark, node_rows):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, set_id string")
    found = {r.doc_id: r for r in near_duplicates(docs, words=4, node_rows=node_rows).collect()}
    assert {i: r.component_id for i, r in found.items()} == brute_groups(texts, 4)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_pairs_that_share_a_long_boilerplate_are_all_found(spark):
    # each pair shares 80 of 100 words, 56 of them with all other texts
    words = lambda name, count: [f"{name}x{i}" for i in range(count)]
    texts = [" ".join(words("all", 56) + words(f"pair{n // 2}", 24) + words(f"own{n}", 10)) for n in range(400)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1, node_rows=32).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n - n % 2 for n in range(400)}


def test_near_copies_of_odd_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "d e f"), (2, "d e f"), (3, None), (4, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 7
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (1, 1), (2, 1), (3, 3), (4, 4)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, None)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_suffix_array_sorts_suffixes():
    rng = random.Random(5)
    for size in [*range(12)] * 60 + [3000]:
        text = bytes(rng.choice(b"ab" if size % 2 else b"abc") for _ in range(size))
        assert suffix_array(text) == sorted(range(size + 1), key=lambda i: text[i:])


def brute_kept(texts: list[str | None]) -> list[bytes]:
    first, kept = {}, []
    for i, text in enumerate((t or "").encode() for t in texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first.setdefault(text[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


@pytest.mark.parametrize("group_pieces", [20_000, 2])
def test_repeated_passages_match_brute_force(spark, group_pieces):
    texts = made_up_texts(8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in remove_repeats(docs, group_pieces=group_pieces).collect()}
    assert [bytes(found[i].kept) for i in range(len(texts))] == brute_kept(texts)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found.values())


def test_repeats_of_odd_rows(spark):
    long = "many words that stand here again and again in the same order as before"
    rows = [(None, long), (2, long), (2, long), (3, long), (4, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (2, 0), (2, 0), (3, len(long)), (4, 0)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
