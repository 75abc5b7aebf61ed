"""Lenient, never-failing parsers for the free-text tags and requested rises.

Map tags hold whatever mappers typed. These parsers accept a strict numeric pattern and
turn everything else into NULL rather than failing the job, so a junk tag never stops a
run and never turns into a wrong number. They use only built-in Spark expressions, so
they work the same with ANSI mode on or off.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RISE = 0
MAX_RISE = 8848

# An optional sign, ASCII digits, optionally a '.' followed by ASCII digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PART_PATTERN = r"^[+-]?[0-9]+"
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def parse_population(text: Column) -> Column:
    """Integer evacuee count: the integer part of a plain decimal number, else NULL.

    ``' 12 '`` and ``'12.9'`` give 12, ``'+80'`` 80 and ``'-5'`` -5. ``'1,200'``,
    ``'about 500'``, ``''``, ``'1.2e3'``, non-ASCII digits and values outside the 32-bit
    range give NULL.
    """
    s = strip_spaces(text)
    return F.when(
        s.rlike(NUMBER_PATTERN),
        F.regexp_extract(s, INTEGER_PART_PATTERN, 0).try_cast("int"),
    )


def parse_safe_population(text: Column) -> Column:
    """Population of a destination city as a double: the plain decimal value, else NULL."""
    s = strip_spaces(text)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()
RISE_PATTERN = r"^[+-]?\p{Nd}+\z"
_RISE_RE = re.compile(r"^[+-]?\d+$")


def parse_rise_text(text: Column) -> Column:
    """Rise in metres from raw text, NULL unless a valid integer in 0..8848.

    The text is not trimmed. Any script's decimal digits are accepted, as a standard
    integer parse does; the value must fit 32 bits.
    """
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    value = ascii_digits.try_cast("int")
    ok = text.rlike(RISE_PATTERN) & value.between(MIN_RISE, MAX_RISE)
    return F.when(ok, value)


def rise_reason(text: Column) -> Column:
    """Why a rise text is rejected, NULL when it is valid."""
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    value = ascii_digits.try_cast("int")
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(~text.rlike(RISE_PATTERN), F.lit("not_an_integer"))
        .when(value.isNull(), F.lit("too_large"))
        .when(~value.between(MIN_RISE, MAX_RISE), F.lit("out_of_range"))
    )


def check_rise(rise) -> int:
    """Validate a rise given as a parameter; raise ``ValueError`` unless 0..8848."""
    if isinstance(rise, bool):
        raise ValueError(f"rise must be an integer number of metres, got {rise!r}")
    if isinstance(rise, str):
        if not _RISE_RE.match(rise) or rise != rise.strip():
            raise ValueError(f"rise must be an integer number of metres, got {rise!r}")
        rise = int(rise)
    if not isinstance(rise, int):
        raise ValueError(f"rise must be an integer number of metres, got {rise!r}")
    if not MIN_RISE <= rise <= MAX_RISE:
        raise ValueError(f"rise must lie in {MIN_RISE}..{MAX_RISE} metres, got {rise}")
    return rise
