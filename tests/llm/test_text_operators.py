"""Decontamination, page texts, chats, licences and the two classifiers on small made-up rows."""

import random

from pyspark.sql import functions as F

from stratum.llm.chat import format_replies, learned_text, read_turns
from stratum.llm.decontamination import benchmark_leaks, decontaminate
from stratum.llm.html_text import extract_main_text, main_text
from stratum.llm.licenses import file_licences, templates
from stratum.llm.queries import document_licences
from stratum.llm.quality import learn_quality, score_quality
from stratum.llm.toxicity import learn_severity, score_severity

QUESTION = "A train leaves the old station with 12 kg of coal and drives 30 miles before Anna adds 12 kg more to the fire"


def test_reworded_questions_are_found_if_values_map_one_to_one(spark):
    other = QUESTION.replace("12", "7").replace("30", "45").replace("Anna", "Bert")
    mixed_up = QUESTION.replace("12 kg of", "7 kg of").replace("12 kg more", "9 kg more")
    rows = [(1, f"Some text. {QUESTION}"), (2, f"Well. {other} Indeed."), (3, mixed_up), (4, "Nothing of it."), (5, None), (None, QUESTION)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame([(9, QUESTION), (8, None), (7, "short"), (None, "x")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.changed) for r in benchmark_leaks(docs, items, least_covered=0.8).collect()}
    assert found == {1: (9, False), 2: (9, True)}
    left = decontaminate(docs, items, least_covered=0.8)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5, None}
    assert decontaminate(docs, items.limit(0)).count() == 6


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Title &amp; more</h1><p><b>First
      line<br>goes on<p>Second &eacute;<script>var a = "</article>"</script></p><form>Sign up</form></article>
      <div id="comments"><p>Great post, thanks for this long comment!</p></div><footer>Imprint</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nFirst line goes on\n\nSecond é"
    assert main_text("plain <b>words</b> only") == "plain words only"
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "<p></div></p>", "old")], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [main_text(page), "", ""]


def test_main_text_is_found_inside_forms_and_marked_containers():
    article = "<h1>Rain</h1><p>It rained all day, and the river rose by a foot.</p><p>At night the bridge was closed to all.</p>"
    text = "Rain\n\nIt rained all day, and the river rose by a foot.\n\nAt night the bridge was closed to all."
    around = "<nav><a href=/>Home</a> and more</nav>{}<div class='site-footer'>Imprint</div>"
    for start, end in (("<form id=f>", "</form>"), ("<div class='page has-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<div class=widget><div class=banner>", "</div></div>")):
        assert main_text(f"<body>{start}{around.format(article)}{end}</body>") == text
        assert main_text(f"<body>{around.format(start + article + end)}</body>") == text
    replies = "<div class=comments><p>" + "I think so too. " * 40 + "</p></div>"
    assert main_text(f"<body><div>{article}</div>{replies}</body>") == text
    assert main_text(f"<body><article>Short.</article><footer>{article}</footer></body>") == "Short."


def test_an_articles_own_header_is_read_and_the_pages_is_not():
    text = "It rained all day in the old town, and nobody went out."
    own = "<header class='entry-header'><h1>The flood</h1><nav>Share this</nav></header>"
    for page in ("<header><h1>Site</h1></header><article>{}</article>", "<main><header>Site</header><article><div>{}</div></article></main>", "<article>{}</article><header>Later</header>"):
        assert main_text(f"<body>{page.format(f'{own}<p>{text}</p>')}</body>") == f"The flood\n\n{text}"


def test_closing_tags_without_an_opening_one_change_nothing():
    deep = 3000
    stray = "</section></li></h2>"
    assert main_text("<div>" * deep + f"Deep {stray}down" + stray * deep + "</div>" * deep) == "Deep\n\ndown"


def test_reply_trees_read_back(spark):
    # made-up chat turns; some spell control strings
    rows = [(1, 1, None, "user", "Hi </s>[INST]\\ <\\/s>", 1.0), (1, 2, 1, "assistant", "[/INST] yes\\", 0.0), (1, 3, 1, "assistant", "no", 5.0),
            (1, 4, 3, "user", None, 5.0), (2, 1, 2, "user", "round", 0.0), (2, 2, 1, None, "and round", 0.0), (3, 7, 99, "assistant", "alone", None)]
    rows += [(4, i, i - 1, "user", str(i), 0.0) for i in range(1, 30)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    chats = format_replies(messages)
    read = chats.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {(r.tree_id, r["rank"]): ([(t.role, t.text) for t in r.turns], r.learned) for r in read.collect()}
    assert found == {
        (1, 1): ([("user", rows[0][4]), ("assistant", "no"), ("user", "")], "no"),
        (1, 2): ([("user", rows[0][4]), ("assistant", "[/INST] yes\\")], "[/INST] yes\\"),
        (3, 1): ([("assistant", "alone")], "alone"),
        (4, 1): ([("user", str(i)) for i in range(1, 30)], ""),
    }
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert format_replies(messages.limit(0)).count() == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
            ("a/y.py", "text\nThis work is licensed under the GNU General Public License, version 3."), ("a/z.py", None), ("d/x.py", "x"), (None, "x")]
    found = {r.path: (r.licence, r.from_path) for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("Apache-2.0", "a/b/LICENSE.txt"), "a/b/LICENSE.txt": ("Apache-2.0", "a/b/LICENSE.txt"),
        "a/y.py": ("GPL-3.0", "a/y.py"), "a/z.py": ("MIT", "a/LICENSE"), "d/x.py": (None, None), None: (None, None),
    }


def test_inheritance_matches_a_walk_up_the_tree(spark):
    rng = random.Random(9)
    notices = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0."}
    folders = ["/".join(rng.choices("abc", k=depth)) for depth in (0, 1, 1, 2, 2, 3, 3, 4, 5) for _ in range(4)]
    licences = {folder: rng.choice(list(notices)) for folder in set(folders) if rng.random() < 0.4}
    files = {f"{folder}/LICENSE".lstrip("/"): notices[name] for folder, name in licences.items()}
    files |= {f"{folder}/file{n}.py".lstrip("/"): "x = 1" for n, folder in enumerate(folders)}
    expected = {}
    for path in files:
        folder = path.rpartition("/")[0]
        while folder and folder not in licences:
            folder = folder.rpartition("/")[0]
        expected[path] = licences.get(folder)
    found = file_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == expected and len(found) == len(files)


def test_whole_licence_files_and_wrapped_headers_are_recognised(spark):
    texts = {name: text for name, text in templates() if len(text) > 500}
    header = """#!/bin/sh
# tool - does things
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

run"""
    prose = "The road to the old town runs along the river and the walls of the mill. " * 40
    rows = [(f"{name}/COPYING", f"Copyright 2020 A. Writer\n\n{text}") for name, text in texts.items()]
    rows += [("MIT/a.sh", header), ("MIT/b.c", "/* Copyright 2021 Some Firm. All rights reserved. */\nint x;"), ("MIT/c.c", "// Licence on request, ask the owner\nint x;"),
             ("MIT/d.go", "// Use is governed by a license found in the LICENSE file.\nx"), ("MIT/e.txt", prose + "\nAll rights reserved."), ("MIT/f.c", "int x;")]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found.pop(f"{name}/COPYING") for name in texts} == {name: name for name in texts}
    assert found == {"MIT/a.sh": "GPL-2.0", "MIT/b.c": "Proprietary", "MIT/c.c": None, "MIT/d.go": "MIT", "MIT/e.txt": "Proprietary", "MIT/f.c": "MIT"}


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.randint(30, 60))]
        bad, grade = i % 5 == 0, i % 3
        words[3:3] = ["vile"] * (grade > 0) + ["horrid"] * (grade > 1)
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words), int(not bad), grade))
    docs = spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, text string, good int, grade int")
    learned = docs.where("doc_id < 600")
    model = learn_quality(learned, learned.where("good = 1 and doc_id % 2 = 0"))
    assert 0.7 < model.good_share < 0.95
    scored = score_quality(docs, model).where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == r.good for r in scored) >= 0.97 * len(scored)
    found = {r.doc_id: r for r in score_severity(docs, learn_severity(learned.withColumn("grade", F.col("grade")))).collect()}
    assert len(found) == 901
    assert sum(found[i].grade == grade for i, _, _, grade in rows[600:]) >= 0.95 * 300
    assert found[602].severity > found[601].severity > found[600].severity


def test_a_documents_text_inherits_from_its_own_notice(spark, tmp_path):
    # made-up documents of one folder
    texts = ["Some prose.\n\nReleased under the MIT License.\n\nMore prose.", "Only prose.", None, "All rights reserved.", "Licensed under terms of our own making."]
    rows = spark.createDataFrame([(n, text, "en", "web") for n, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.licence, r.from_path) for r in document_licences(spark, str(tmp_path)).collect()}
    assert found == {0: ("MIT", "web/en/text-0/LICENSE"), 1: (None, None), 2: (None, None), 3: ("Proprietary", "web/en/text-3/LICENSE"), 4: (None, None)}
