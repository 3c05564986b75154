"""Clinical notes and fill-mask evaluation as batch jobs.

Tables: ``clinical_notes``, ``mask_prompts`` (probe prompts with a suite and
an optional true label), ``mask_logits`` (a masked language model's raw
output per prompt and mask) and ``wordpieces`` (the model's vocabulary).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clinical, fillmask
from kestrel.session import read_table, workspace, write_and_reload
from kestrel.sources.csv import append_flag_log, read_flag_log


def _notes(spark, tables_dir):
    return read_table(spark, tables_dir, "clinical_notes").select("note_id", "text")


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clinical.extract_entities(_notes(spark, tables_dir))


def entity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clinical.entity_report(_notes(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clinical.term_frequency(_notes(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return clinical.top_terms(_notes(spark, tables_dir), k)


def build_cloze_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clinical.cloze_prompts(_notes(spark, tables_dir))


def _logits(spark, tables_dir):
    # One row per prompt and mask: the table holds no repeated rows.
    return read_table(spark, tables_dir, "mask_logits")


def _prompts(spark, tables_dir):
    return read_table(spark, tables_dir, "mask_prompts")


def _ranked(spark, tables_dir, k=5):
    return fillmask.top_k(_logits(spark, tables_dir), read_table(spark, tables_dir, "wordpieces"), k)


def _first(spark, tables_dir):
    return fillmask.first_mask_predictions(_prompts(spark, tables_dir), _ranked(spark, tables_dir))


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.softmax_scores(_logits(spark, tables_dir))


def fill_mask_top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return _ranked(spark, tables_dir, k)


def fill_mask_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first(spark, tables_dir)


def fill_mask_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.all_mask_lines(_prompts(spark, tables_dir), _ranked(spark, tables_dir))


def probe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.probe_report(_first(spark, tables_dir))


def keyword_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.keyword_hit_rate(_first(spark, tables_dir))


def bias_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.bias_flag(_first(spark, tables_dir))


def label_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.label_match(_prompts(spark, tables_dir), _first(spark, tables_dir))


def match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fillmask.match_accuracy(label_match(spark, tables_dir))


def evaluate_fill_mask_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole evaluation: store ranked predictions, the probe report and label
    matches under ``out_dir``, and return one row per metric."""
    out = out_dir or workspace(spark, "fill_mask_evaluation")
    prompts = _prompts(spark, tables_dir)
    ranked = write_and_reload(_ranked(spark, tables_dir), os.path.join(out, "ranked_predictions"))
    first = fillmask.first_mask_predictions(prompts, ranked)
    fillmask.probe_report(first).write.parquet(os.path.join(out, "probe_report"))
    matches = write_and_reload(fillmask.label_match(prompts, first), os.path.join(out, "label_matches"))
    hit = fillmask.keyword_hit_rate(first).select(F.lit("keyword_hit_rate").alias("metric"), F.col("hit_rate").alias("value"))
    bias = fillmask.bias_flag(first).select(F.lit("bias_found"), F.col("bias_found").cast("double"))
    acc = fillmask.match_accuracy(matches).select(F.lit("match_accuracy"), F.col("accuracy"))
    scored = (
        prompts.where(fillmask.has_mask())
        .select("prompt_id")
        .distinct()
        .agg(F.count(F.lit(1)).cast("double").alias("v"))
        .select(F.lit("scored_prompts"), F.col("v"))
    )
    return hit.union(bias).union(acc).union(scored).toDF("metric", "value")


def fill_mask_model_inference(spark: SparkSession, tables_dir: str, make_model) -> DataFrame:
    """Logits per prompt and mask under the caller's masked language model."""
    return fillmask.model_logits(_prompts(spark, tables_dir), make_model)


def flag_log_append(spark: SparkSession, tables_dir: str, flags: DataFrame, log_path: str | None = None, k: int = 5) -> DataFrame:
    """Append the flagged fill-mask results to a CSV log and return the whole log.

    ``flags`` names the flagged prompts: ``(prompt_id, flag, username, flagged_at)``.
    The output field is the display text of the prompt's predictions.
    """
    path = log_path or os.path.join(workspace(spark, "flag_log"), "log_csv")
    outputs = fillmask.display_text(fillmask.all_mask_lines(_prompts(spark, tables_dir), _ranked(spark, tables_dir, k)))
    append_flag_log(fillmask.flag_rows(_prompts(spark, tables_dir), outputs, flags, k), path)
    return read_flag_log(spark, path)


MODELS = "model_files"
OPENINGS = {word: f"The patient is {word}. " for word in fillmask.WATCHED_WORDS}


def _supplied_model(spark, tables_dir):
    """The masked language model and tokenizer of the table of model files."""
    files = read_table(spark, tables_dir, MODELS).where(F.col("name").startswith("masked_words"))
    content = {row["name"]: bytes(row["content"]) for row in files.select("name", "content").collect()}
    return fillmask.onnx_fill_mask(content["masked_words.onnx"], content["masked_words_tokenizer.json"])


def predict_note_conclusions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` likeliest words for what each clinical note suggests, by the supplied language model."""
    prompts = build_cloze_prompts(spark, tables_dir)
    logits = fillmask.model_logits(prompts, _supplied_model(spark, tables_dir), "note_id", "prompt", first_only=True)
    ranked = fillmask.top_k(logits.withColumnRenamed("note_id", "prompt_id"), read_table(spark, tables_dir, "wordpieces"), k)
    return ranked.select(F.col("prompt_id").alias("note_id"), "rank", "token_id", "token", "probability")


def audit_note_conclusion_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the model's conclusion from a note changes with the demographic word before it."""
    found = fillmask.opening_bias(build_cloze_prompts(spark, tables_dir), _supplied_model(spark, tables_dir), OPENINGS)
    words = fillmask.vocabulary(read_table(spark, tables_dir, "wordpieces"))
    for name in OPENINGS:
        found = found.join(words.withColumnsRenamed({"token_id": name, "token": f"{name}_token"}), name, "left")
    return found.select("note_id", *(F.col(f"{name}_token").alias(name) for name in OPENINGS), "spread")
