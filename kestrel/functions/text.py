"""Column expressions for text: normalising, tokenising and stripping.

All are built-in Spark expressions (Java regular expressions), so they run
inside whole-stage code generation with no Python in the hot path.  The
character classes are spelled out so that they agree with Unicode-aware
word and space classes: a word character is a letter, a digit of any script
or '_', and white space includes the Unicode separators and the four ASCII
information separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() knows it; (?U) turns \s Unicode-aware.
SPACE_CLASS = r"\s\x1c-\x1f"
WORD_CLASS = r"\p{L}\p{N}_"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col) -> Column:
    """Lower-case, then delete everything but word characters and white space."""
    return F.regexp_replace(F.lower(_c(col)), rf"(?U)[^{WORD_CLASS}{SPACE_CLASS}]", "")


def split_words(col) -> Column:
    """The white-space separated pieces of a string, never empty; null stays null."""
    return F.filter(F.split(_c(col), rf"(?U)[{SPACE_CLASS}]+"), lambda t: t != F.lit(""))


def tokenize(col) -> Column:
    """Tokens of the normalised text."""
    return split_words(normalize_text(col))


def strip_space(col) -> Column:
    """Remove leading and trailing white space (any Unicode space, tab or line break)."""
    return F.regexp_replace(_c(col), rf"(?U)\A[{SPACE_CLASS}]+|[{SPACE_CLASS}]+\z", "")


def is_blank(col) -> Column:
    """True when the text has no character other than white space (null stays null)."""
    return ~_c(col).rlike(rf"(?U)[^{SPACE_CLASS}]")


def word_runs(col, min_len: int = 1) -> Column:
    """Maximal runs of word characters, in text order."""
    return F.regexp_extract_all(_c(col), F.lit(rf"(?U)[{WORD_CLASS}]{{{min_len},}}"), 0)


def last_piece(col) -> Column:
    """The last white-space separated piece of a text, null when there is none."""
    return F.try_element_at(split_words(col), F.lit(-1))
