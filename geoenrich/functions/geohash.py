"""Geohash cells as Spark column expressions.

A geohash of ``p`` characters holds ``5p`` bits, longitude and latitude interleaved
starting with longitude.  The cell indexes are computed with one division each (divide
first, then add the offset, so values on a split land in the upper half exactly as
bisection does), the bits are interleaved with the usual Morton masks, and ``conv`` plus
``translate`` write the base-32 text.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Digits that ``conv(n, 10, 32)`` writes, in digit order 0..31.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# Grid of a 5-character cell: 13 longitude bits and 12 latitude bits.
CELL_X_BITS = 13
CELL_Y_BITS = 12

_SPREAD_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _bits(precision: int) -> tuple[int, int]:
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _cell_index(value: Column, span: float, bits: int) -> Column:
    width = span / (1 << bits)
    idx = F.floor(value / F.lit(width)) + F.lit(1 << (bits - 1))
    return F.least(idx, F.lit((1 << bits) - 1)).cast("long")


def _spread(c: Column) -> Column:
    for shift, mask in _SPREAD_MASKS:
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
    return c


def _compact(c: Column) -> Column:
    c = c.bitwiseAND(F.lit(0x5555555555555555))
    for shift, mask in (
        (1, 0x3333333333333333),
        (2, 0x0F0F0F0F0F0F0F0F),
        (4, 0x00FF00FF00FF00FF),
        (8, 0x0000FFFF0000FFFF),
        (16, 0x00000000FFFFFFFF),
    ):
        c = c.bitwiseOR(F.shiftright(c, shift)).bitwiseAND(F.lit(mask))
    return c


def interleave(x: Column, y: Column, precision: int = 5) -> Column:
    """The ``5 * precision``-bit geohash code of cell indexes ``x`` (longitude) and ``y``."""
    if (5 * precision) % 2:
        return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))
    return F.shiftleft(_spread(x), 1).bitwiseOR(_spread(y))


def code_to_text(code: Column, precision: int = 5) -> Column:
    return F.translate(F.lpad(F.conv(code.cast("string"), 10, 32), precision, "0"), _CONV_DIGITS, GEOHASH_ALPHABET)


def geohash(lat: Column, lng: Column, precision: int = 5) -> Column:
    """Standard base-32 geohash of ``(lat, lng)`` with ``precision`` characters.

    Inputs must already lie in [-90, 90] and [-180, 180] and not be NaN; validate first.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    x_bits, y_bits = _bits(precision)
    x = _cell_index(lng, 360.0, x_bits)
    y = _cell_index(lat, 180.0, y_bits)
    return code_to_text(interleave(x, y, precision), precision)


def is_cell(g: Column, precision: int = 5) -> Column:
    """True when ``g`` is exactly ``precision`` lower-case geohash characters."""
    return g.rlike(f"^[{GEOHASH_ALPHABET}]{{{precision}}}$")


def cell_xy(g: Column) -> tuple[Column, Column]:
    """Integer cell indexes ``(x, y)`` of a valid 5-character geohash (see ``is_cell``)."""
    return code_xy(cell_code(g))


def cell_code(g: Column) -> Column:
    """The 25-bit code of a valid 5-character geohash."""
    return F.conv(F.translate(g, GEOHASH_ALPHABET, _CONV_DIGITS), 32, 10).cast("long")


def code_xy(code: Column) -> tuple[Column, Column]:
    """Cell indexes of a 25-bit code: longitude bits sit at even positions, latitude bits at odd ones."""
    return _compact(code), _compact(F.shiftright(code, 1))


def cell_text(x: Column, y: Column) -> Column:
    """The 5-character geohash of integer cell indexes ``(x, y)``."""
    return code_to_text(interleave(x, y, 5), 5)


def coordinates_valid(lat: Column, lng: Column) -> Column:
    """Both coordinates present, not NaN, and inside [-90, 90] and [-180, 180]."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & lat.between(-90.0, 90.0)
        & lng.between(-180.0, 180.0)
    )


def geohash_sql(lat: str, lng: str) -> str:
    """SQL text (DuckDB dialect) of the 5-character geohash of ``lat``, ``lng``: the same
    divide-then-offset cell indexes, bits interleaved by shifts, one character per five
    bits.  Used by SQL statements that check the Spark plans."""
    x = f"least(CAST(floor(({lng}) / (360.0 / 8192)) AS BIGINT) + 4096, 8191)"
    y = f"least(CAST(floor(({lat}) / (180.0 / 4096)) AS BIGINT) + 2048, 4095)"
    # Bitwise operators share one precedence level in SQL, so each term is bracketed.
    terms = [f"(((({x}) >> {k}) & 1) << {2 * k})" for k in range(CELL_X_BITS)]
    terms += [f"(((({y}) >> {k}) & 1) << {2 * k + 1})" for k in range(CELL_Y_BITS)]
    code = "(" + " | ".join(terms) + ")"
    chars = [f"substr('{GEOHASH_ALPHABET}', CAST((({code}) >> {5 * (4 - i)}) & 31 AS INTEGER) + 1, 1)" for i in range(5)]
    return " || ".join(chars)
