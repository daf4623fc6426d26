"""The visitor bitmap hash.

A visitor id is written as decimal text and hashed by ``h = m * h + code`` over its
characters, starting from 0, where ``m = seed + 1``; the result is taken modulo the bitmap
capacity ``2 ** bits``. With the default seed 77 this is ``h = 78 * h + code``.

Because the capacity is a power of two, the fold equals the flat sum
``sum(code[i] * m ** (n - 1 - i)) mod 2 ** bits``. Reading the text backwards makes the
weight of character ``j`` equal to ``m ** j``, a constant, so the whole hash is one
arithmetic expression that stays inside whole-stage code generation (no lambda, no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The longest decimal text of a 64-bit integer: "-9223372036854775808".
MAX_DIGITS = 20


def bitmap_offset(user_id: Column | str, bits: int = 28, seed: int = 77) -> Column:
    """Bitmap position of ``user_id`` in ``[0, 2 ** bits)``; null for a null id."""
    if not 1 <= bits <= 32:
        raise ValueError("bits must be between 1 and 32")
    cap = 1 << bits
    mult = seed + 1
    text = (F.col(user_id) if isinstance(user_id, str) else user_id).cast("bigint").cast("string")
    backwards = F.reverse(text)
    total = None
    for j in range(MAX_DIGITS):
        weight = pow(mult, j, cap)
        # ascii('') is 0, so positions past the end of the text add nothing.
        term = F.ascii(F.substring(backwards, j + 1, 1)).cast("bigint") * F.lit(weight)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(cap))
