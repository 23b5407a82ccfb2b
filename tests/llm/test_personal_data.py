"""Personal data found from anchors against whole-text patterns. All names and numbers are made up."""

import hashlib
import random
import re

from stratum.llm import queries
from stratum.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if fits(kind, m.group())]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


WRITTEN = [
    "4111 1111-1111 1111", "4111111111111112", "+49 (30) 1234-5678 90", "+1", "+1 2", "192.168.0.001", "1.2.3.4.5.6.7.8", "1.2.3", "256.1.1.1", "10.0.0.0255",
    "ann.lee+x@mail.example.org", "a@b", "a@b@c.de", "a@b.c@d.e", "x@-.-_y@z.q", "@", "..@a.b", "é@ä.com", "𝟙𝟚@x.yz", " ", "\n", "-", ".", "+", "7", "42", "é", "word",
]


def test_spans_match_whole_text_patterns(spark):
    rng = random.Random(8)
    texts = [None, "", "9" * 5000, "1." * 3000, "+1" + " " * 5000, "a@" * 2000 + "b.c", *WRITTEN]
    texts += ["".join(rng.choices(WRITTEN, k=rng.randint(2, 12))) for _ in range(1500)]
    texts += ["".join(rng.choices("0123456789+@.-  ()aé", k=60)) for _ in range(1500)]
    rows = find_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, spans string")).collect()
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in PATTERNS] for r in rows}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_cues_lead_to_further_kinds(spark):
    texts = {
        1: "pay to IBAN DE89 3704 0044 0532 0130 00, thanks",
        2: "IBAN DE88 3704 0044 0532 0130 00 has a wrong check digit",
        3: "my account number: 1234-5678-90 is open",
        4: "the accounts of 2019 and account 12",
        5: "see https://ann:secret@files.example.org:8080/x and http://example.org/a:b",
    }
    rows = find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if s.kind in ("login", "iban", "account")] for r in rows}
    assert found == {1: [("iban", "DE89 3704 0044 0532 0130 00")], 2: [], 3: [("account", "1234-5678-90")], 4: [], 5: [("login", "https://ann:secret@files.example.org:8080")]}


def test_query_counts_and_digests(spark, tmp_path):
    texts = ["+49 30 1234567890 or ann@example.org, ann@example.org", None, "iban: DE89370400440532013000"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "10.0.0.1"), (0, texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert len(found) == 5
    for r in found:
        base = plain_spans("10.0.0.1" if r.doc_id is None else texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in base) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}
    assert {r.doc_id: r.spans for r in found}[2] == "iban:6:28"
