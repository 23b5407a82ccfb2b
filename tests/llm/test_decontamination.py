"""Benchmark items that start sentences with names, are short or full of numbers; all made up."""

from stratum.llm.decontamination import benchmark_leaks

APPLES = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
SUMS = "Compute 12 + 7, 45 + 9, 31 + 8 and 64 + 5"
CAPITAL = "What is the capital of France?"


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id, r.covered, r.changed) for r in benchmark_leaks(docs, benchmark).collect()}


def test_names_that_begin_sentences_may_change(spark):
    texts = [APPLES, "Solve this. " + APPLES.replace("Tom", "Anna").replace("5", "8"), APPLES.replace("Tom buys", "Anna buys").replace("does Tom", "does Bert")]
    assert leaks(spark, texts, [APPLES]) == {(0, 0, 1.0, False), (1, 0, 1.0, True)}


def test_short_and_dense_items_are_found_as_they_stand(spark):
    texts = [f"First: {SUMS}. Then more.", SUMS.replace("12", "13").replace("31", "1"), f"Well, {CAPITAL.lower()} Paris.", "What is the capital of Spain?", "Add 1.5 now", "Add 15 now"]
    assert leaks(spark, texts, [SUMS, CAPITAL, "add 1.5"]) == {(0, 0, 1.0, False), (2, 1, 1.0, False), (4, 2, 1.0, False)}
