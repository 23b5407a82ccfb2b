"""Text normalisation expressions.

Raw exports arrive as text exactly as read from headered CSV.  Two rules recur:

* a field is *missing* when it is null, empty, or exactly one of the tokens a CSV
  reader treats as "not available" (case and surrounding spaces matter);
* labels such as status, city and state are compared after removing *all* Unicode
  white space at both ends -- Spark's ``trim`` removes only the ASCII space, which
  would leave tabs and no-break spaces in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact texts that stand for a missing value in raw exports (the default
# missing-value list of common CSV readers); the empty string is also missing.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Unicode counts as white space: ASCII tab to carriage return,
# the four information separators U+001C..U+001F, space, next-line, no-break
# space, ogham space, the en/em space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the text is null, empty or exactly a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove every Unicode white-space character at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def strip_lower(c: Column | str) -> Column:
    """Strip Unicode white space at both ends, then lower-case (accents are kept)."""
    return F.lower(strip_space(c))


def strip_upper(c: Column | str) -> Column:
    """Strip Unicode white space at both ends, then upper-case."""
    return F.upper(strip_space(c))
