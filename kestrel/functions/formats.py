"""Display formatting of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_text(col: Column) -> Column:
    """'$' and the value rounded half-even to cents with thousands separators ('$-7.25')."""
    return F.concat(F.lit("$"), F.format_number(col, 2))


def probability_line(token: Column, probability: Column, places: int = 4) -> Column:
    """'token (0.1445)': a token and its probability rounded half-even."""
    return F.concat(token, F.lit(" ("), F.format_number(probability, places), F.lit(")"))
