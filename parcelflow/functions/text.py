"""Column expressions for raw text: white space, word splitting, pair lines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the upstream scripts' `str.split()` / `str.strip()` see it: the
# Unicode White_Space characters plus the four separators U+001C to U+001F.
# Written with `\x{...}` escapes, which both Java regex and RE2 understand.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_WS_RUN = f"{WHITESPACE_CLASS}+"
# The same characters as a literal set, for `btrim`.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (see WHITESPACE_CLASS) at both ends of a string.

    `btrim` with a literal character set scans only the two ends; an anchored
    regular expression would be tried at every position of a long line.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the string is empty or white space only."""
    return col_of(c).rlike(f"\\A{WHITESPACE_CLASS}*\\z")


def split_words(c: Column | str) -> Column:
    """Split on runs of white space and drop empty tokens (array<string>)."""
    return F.filter(F.split(col_of(c), _WS_RUN, -1), lambda t: t != "")


def pair_key(c: Column | str) -> Column:
    """Text before the first tab; the whole text when there is no tab."""
    return F.substring_index(col_of(c), "\t", 1)


def pair_value(c: Column | str) -> Column:
    """Text after the first tab (it may hold more tabs); null with no tab."""
    c = col_of(c)
    pos = F.instr(c, "\t")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def has_tab(c: Column | str) -> Column:
    return F.instr(col_of(c), "\t") > 0


def composite_id(*cols: Column | str) -> Column:
    """Join values with '_' after casting them to text; null if any is null.

    Unlike `concat_ws`, a null part makes the whole id null instead of being
    skipped, so two different keys can never collapse into one id.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(col_of(c).cast("string"))
    return F.concat(*parts)
