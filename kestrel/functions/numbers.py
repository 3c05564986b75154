"""Parsing numbers typed as text, with the rules of a form's number parser.

A number is optional surrounding white space, an optional sign, decimal
digits of any script with an optional fraction, and an optional exponent.
Digits of other scripts (for example Arabic-Indic) are mapped to ASCII with
``translate`` before the cast.  'NaN', 'Infinity', '12,5' and anything else
is malformed; a value that overflows to infinity is malformed too.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.text import SPACE_CLASS, strip_space

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    src, dst = unicode_digit_map()
    return F.translate(col, src, dst)


def parse_number(col: Column) -> Column:
    """The double value of a typed number, null when absent, empty or malformed."""
    text = strip_space(ascii_digits(col))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
