"""Personal data in texts: anchors found in one pass, then expanded by local parsers.

An Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and
account cues.  Each kind has a parser that reads the text around an anchor, finds
where the item begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import text_slices

# In the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "login", "iban", "account"]

SCHEMES = ["http://", "https://", "ftp://", "sftp://", "ssh://"]
ACCOUNT_CUES = ["account", "acct", "konto", "kontonummer", "cuenta", "compte"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s:@/?#\"'<>]++:[^\s:@/?#\"'<>]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]++)?+")
_IBAN = re.compile(r"[\s:]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[ :]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9A-Za-z]|[ -][0-9])", re.IGNORECASE)

Span = tuple[int, int]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


# Parsers take the text, where the anchor starts and ends, and where the last item
# of their kind ended. They return the spans found and where to go on.


def _email(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    domain = _DOMAIN.match(text, after)
    start = at
    while domain and start > done and text[start - 1] in _LOCAL:
        start -= 1
    return ([(start, domain.end())], domain.end()) if start < at else ([], done)


def _ip(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    """Four numbers up to 255; a longer dotted row is read in fours from its start."""
    row = _DOTTED.match(text, at)
    if "." not in row.group():
        return [], row.end()
    parts, found, start = row.group().split("."), [], at
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
            found.append((start, end))
        start = end + 1
    return found, row.end()


def _card(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    end = _GROUPED.match(text, at).end()
    if end - at < 14:
        return [], end
    digits = _digits(text[at:end])
    return ([(at, end)] if 14 <= len(digits) <= 19 and _passes_luhn(digits) else []), end


def _phone(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    number = _DIALLED.match(text, at)
    if not number:
        return [], done
    return ([number.span()] if 10 <= len(_digits(number.group())) <= 15 else []), number.end()


def _login(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    """A web address that carries a user's name and password."""
    rest = _LOGIN.match(text, after)
    return ([(at, rest.end())], rest.end()) if rest else ([], done)


def _iban(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    number = _IBAN.match(text, after)
    if not number:
        return [], done
    plain = number[1].replace(" ", "")
    valid = 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return ([number.span(1)] if valid else []), number.end()


def _account(text: str, at: int, after: int, done: int) -> tuple[list[Span], int]:
    number = _ACCOUNT.match(text, after)
    return ([number.span(1)], number.end()) if number else ([], done)


_PARSERS: dict[str, Callable[[str, int, int, int], tuple[list[Span], int]]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "login": _login, "iban": _iban, "account": _account,
}


def _automaton():
    import ahocorasick

    anchors = {"@": ["email"], "+": ["phone"], "IBAN": ["iban"], "Iban": ["iban"], "iban": ["iban"]}
    anchors |= {digit: ["ip", "card"] for digit in "0123456789"}
    anchors |= {scheme: ["login"] for scheme in SCHEMES}
    anchors |= {spelled: ["account"] for cue in ACCOUNT_CUES for spelled in (cue, cue.title(), cue.upper())}
    found = ahocorasick.Automaton()
    for anchor, kinds in anchors.items():
        found.add_word(anchor, (len(anchor), [KINDS.index(k) for k in kinds]))
    found.make_automaton()
    return found


def _spans(text: str, automaton) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of every item, in order."""
    done, found = [0] * len(KINDS), []
    for last, (length, kinds) in automaton.iter(text):
        start = last + 1 - length
        for kind in kinds:
            if start >= done[kind]:
                spans, done[kind] = _PARSERS[KINDS[kind]](text, start, last + 1, done[kind])
                found.extend((a, kind, b) for a, b in spans)
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's items as ``doc_id, spans``: kind, start and end in characters.

    Emails, IP addresses, payment cards and phone numbers in the common written
    forms, and further web addresses with a password, IBANs and account numbers
    after a cue.  Items of one kind never overlap; those of different kinds may.
    Null and empty texts have none.  Every row counts, repeated ones and those
    with a null ``doc_id`` too; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _spans(t.decode(), automaton)] for t in texts]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(rows, kind)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")
