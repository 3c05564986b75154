"""Spelling correction: an unknown word becomes the corpus word that is the fewest edits away.

An edit inserts, deletes or replaces one character, or swaps two neighbouring
ones.  Words that ``n`` edits turn into each other have a string in common
once up to ``n`` characters are deleted from each.  So candidates are found by
an equi-join on such shortened words, and no word is compared with the whole
vocabulary.  One edit is tried first; only words without any match go on to two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import normalize_text, split_words
from kestrel.operators.joins import join_frequent
from kestrel.session import workspace, write_and_reload

# Characters of a long word that count at either end.  One edit changes at most one
# of them into another, so similar words stay similar, and keys stay few and short.
END_CHARS = 15


def spelling_keys(word: Column, edits: int) -> Column:
    """The strings left of a word after deleting up to ``edits`` of its characters."""
    ends = F.concat(F.left(word, F.lit(END_CHARS)), F.right(word, F.lit(END_CHARS)))
    keys = F.array(F.when(F.length(word) > 2 * END_CHARS, ends).otherwise(word))
    for _ in range(edits):
        keys = F.array_distinct(F.flatten(F.transform(keys, _shortened)))
    return keys


def _shortened(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    return F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.length(word))),
    )


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` successive edits turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > edits:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    if not a or not b:
        return True
    if edits == 0:
        return False
    return (
        within_edits(a[1:], b[1:], edits - 1)
        or within_edits(a[1:], b, edits - 1)
        or within_edits(a, b[1:], edits - 1)
        or (a[1:2] == b[0] and within_edits(a[0] + a[2:], b[1:], edits - 1))
        or (b[1:2] == a[0] and within_edits(a[1:], b[0] + b[2:], edits - 1))
    )


def nearest_words(words: DataFrame, vocabulary: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct ``word``, the ``nearest`` vocabulary word at most ``edits`` edits away.

    ``vocabulary`` holds ``(word, count)``.  Of equally near words the one with
    the highest count wins, then the first by code point.  Words without a match are left out.
    """
    found = None
    for most in range(1, edits + 1):
        left = words if found is None else words.join(found, "word", "left_anti")
        asked = left.select("word", F.explode(spelling_keys(F.col("word"), most)).alias("key"))
        known = vocabulary.select(
            F.col("word").alias("nearest"), "count", F.explode(spelling_keys(F.col("word"), most)).alias("key")
        )
        matches = asked.join(known, "key").where(near(F.col("word"), F.col("nearest"), most))
        best = matches.groupBy("word").agg(F.min(F.struct(-F.col("count"), "nearest"))["nearest"].alias("nearest"))
        found = best if found is None else found.unionByName(best)
    return found


def near(a: Column, b: Column, edits: int) -> Column:
    """As :func:`within_edits`, for columns.

    Swaps that precede the other edits are undone in ``a``, those that follow them in ``b``.
    """
    close = F.levenshtein(a, b, edits) >= 0
    if edits == 0:
        return close
    # A swap is worth two plain edits, so words further apart need no search.
    return close | (
        (F.levenshtein(a, b, 2 * edits) >= 0)
        & (F.exists(_swapped(a), lambda w: near(w, b, edits - 1)) | F.exists(_swapped(b), lambda w: near(a, w, edits - 1)))
    )


def _swapped(word: Column) -> Column:
    """The word with each two neighbouring characters swapped, and the word itself."""
    return F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda i: F.concat(
            F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.lit(1)), F.substring(word, i + 1, F.lit(1)),
            F.substring(word, i + 3, F.length(word)),
        ),
    )


def correct_spelling(events: DataFrame, vocabulary: DataFrame, edits: int = 2) -> DataFrame:
    """Each event's text with its unknown words replaced by the nearest vocabulary word.

    A white-space separated piece is unknown when its normalised form is
    neither empty nor in ``vocabulary`` (word, count).  Without a word at most
    ``edits`` edits away it stays as typed.  Pieces are joined by single
    spaces; null text counts as empty.  ``errors`` counts the unknown pieces
    and ``replaced`` those that were corrected.
    """
    pieces = events.select("event_id", F.posexplode_outer(split_words(F.col("text"))).alias("pos", "piece"))
    pieces = pieces.withColumn("word", F.coalesce(normalize_text(F.col("piece")), F.lit("")))
    # Both tables are used several times below, and hold each typed word once. Stored, they are not derived from all texts each time.
    spark = events.sparkSession
    typed = write_and_reload(pieces.groupBy("word").count(), workspace(spark, "typed_words"))
    unknown = typed.select("word").where("word != ''").join(vocabulary, "word", "left_anti")
    fixes = unknown.join(nearest_words(unknown, vocabulary, edits), "word", "left").withColumn("unknown", F.lit(True))
    fixes = write_and_reload(fixes, workspace(spark, "spelling_fixes"))
    fixed = join_frequent(pieces, fixes, "word", "left", counts=typed)
    in_order = F.array_sort(F.collect_list(F.struct("pos", F.coalesce("nearest", "piece").alias("piece"))))
    return fixed.groupBy("event_id").agg(
        F.array_join(in_order["piece"], " ").alias("corrected_text"),
        F.count("unknown").cast("int").alias("errors"),
        F.count("nearest").cast("int").alias("replaced"),
    )
