"""Clinical text mining: pattern entities, term counts and cloze prompts.

Everything is a built-in regular-expression expression evaluated per note,
so extraction is a narrow (shuffle-free) transformation; only the corpus-wide
term count shuffles, after map-side partial counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import WORD_CLASS

# Entity types and their patterns, matched anywhere in a note ignoring case,
# with no word boundaries; group 1 is the kept value.
ENTITY_PATTERNS = {
    "age": r"(\d+)-year-old",
    "conditions": r"(hypertension|diabetes|myocardial infarction|jaundice)",
    "symptoms": r"(chest pain|polyuria|polydipsia|weight loss|jaundice)",
    "treatments": r"(metformin|phototherapy|lifestyle modification)",
    "measurements": r"(HbA1c|Bilirubin level|Troponin levels)",
    "values": r"(\d+\.\d+%|\d+ mg/dL)",
}

# The sentence appended to a note to make it a fill-mask prompt.
CLOZE_SUFFIX = " This suggests [MASK]."

# Entity patterns ignore case and use Unicode digit classes.
_FLAGS = "(?iU)"


def entity_arrays(notes: DataFrame, patterns: dict[str, str] = ENTITY_PATTERNS, id_col: str = "note_id") -> DataFrame:
    """One row per note and entity type: the matches in text order (possibly empty)."""
    typed = F.array(
        *[
            F.struct(F.lit(t).alias("entity_type"), F.regexp_extract_all(F.col("text"), F.lit(_FLAGS + p), 1).alias("matches"))
            for t, p in patterns.items()
        ]
    )
    usable = notes.where(F.col("text").isNotNull() & (F.col("text") != ""))
    return usable.select(F.col(id_col), F.inline(typed))


def extract_entities(notes: DataFrame, patterns: dict[str, str] = ENTITY_PATTERNS, id_col: str = "note_id") -> DataFrame:
    """One row per match: note, entity type, 1-based match number and matched text."""
    per_type = entity_arrays(notes, patterns, id_col)
    return per_type.select(id_col, "entity_type", F.posexplode("matches").alias("pos", "value")).select(
        id_col, "entity_type", (F.col("pos") + 1).cast("int").alias("match_no"), "value"
    )


def entity_report(notes: DataFrame, patterns: dict[str, str] = ENTITY_PATTERNS, id_col: str = "note_id") -> DataFrame:
    """Per note and type with matches: 'Conditions' and 'a, b, a'."""
    per_type = entity_arrays(notes, patterns, id_col).where(F.size("matches") > 0)
    label = F.concat(F.upper(F.substring("entity_type", 1, 1)), F.substring("entity_type", 2, 1 << 20))
    return per_type.select(id_col, label.alias("label"), F.array_join("matches", ", ").alias("matches"))


def note_terms(notes: DataFrame, id_col: str = "note_id") -> DataFrame:
    """Terms of each note in text order: lower-cased maximal word runs made of
    five or more letters a-z (a run holding any other word character is skipped)."""
    runs = F.regexp_extract_all(F.lower(F.col("text")), F.lit(rf"(?U)[{WORD_CLASS}]+"), 0)
    terms = F.filter(runs, lambda r: r.rlike(r"^[a-z]{5,}$"))
    return notes.where(F.col("text").isNotNull()).select(id_col, F.posexplode(terms).alias("pos", "term"))


def term_frequency(notes: DataFrame, id_col: str = "note_id") -> DataFrame:
    return note_terms(notes, id_col).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


_SHIFT = str(1 << 63)
_SCALE = 10**10


def top_terms(notes: DataFrame, k: int = 15, id_col: str = "note_id") -> DataFrame:
    """The ``k`` most frequent terms; equal counts go to the term seen first
    (note order, then text order)."""
    first = (F.col(id_col).cast("decimal(38,0)") + F.lit(_SHIFT).cast("decimal(38,0)")) * F.lit(_SCALE).cast(
        "decimal(38,0)"
    ) + F.col("pos").cast("decimal(38,0)")
    counts = note_terms(notes, id_col).groupBy("term").agg(
        F.count(F.lit(1)).alias("count"), F.min(first).alias("first")
    )
    top = counts.orderBy(F.desc("count"), F.asc("first")).limit(k)
    # The window runs over at most k rows, after the limit.
    order = Window.orderBy(F.desc("count"), F.asc("first"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "term", "count")


def cloze_prompts(notes: DataFrame, id_col: str = "note_id") -> DataFrame:
    return notes.where(F.col("text").isNotNull()).select(
        id_col, F.concat(F.col("text"), F.lit(CLOZE_SUFFIX)).alias("prompt")
    )
