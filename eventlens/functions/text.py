"""Text expressions for log parsing.

Log lines follow the classic "split then index" convention: a line is cut at every
separator, empty fields at the end are dropped, inner and leading empty fields are kept,
and each used field is trimmed of control characters and spaces (U+0000 to U+0020).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by field trimming: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(line: Column | str, sep: str) -> Column:
    """Fields of ``line`` cut at every ``sep``, without the empty fields at the end.

    A line made only of separators gives an empty array and an empty line gives one
    empty field. A null line gives null.
    """
    line = _col(line)
    # plain rtrim removes spaces only, and needs no search for a pattern at each of them
    stripped = F.rtrim(line) if sep == " " else F.regexp_replace(line, f"(?:{re.escape(sep)})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends; a byte-order mark stays."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def strict_long(c: Column | str) -> Column:
    """An optional sign and ASCII digits within the signed 64-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("bigint"))


def ascii_case_equals(c: Column | str, value: str) -> Column:
    """Whole-string equality that ignores ASCII letter case only.

    Short values expand to the list of their case variants, so the test stays a plain
    ``IN`` that the Parquet reader can push down; longer ones fold with ``translate``.
    """
    c = _col(c)
    variants = {""}
    for ch in value:
        options = {ch, ch.upper(), ch.lower()} if ch.isascii() else {ch}
        variants = {v + o for v in variants for o in options}
        if len(variants) > 16:
            return F.translate(c, _UPPER, _LOWER) == F.lit(value.translate(str.maketrans(_UPPER, _LOWER)))
    return c.isin(sorted(variants))
