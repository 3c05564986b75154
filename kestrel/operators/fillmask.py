"""Fill-mask scoring and evaluation over a table of model logits.

Input is one row per (prompt_id, mask_no) with the model's logits over the
whole vocabulary.  Softmax and top-k run inside each row with higher-order
array functions (JVM side), so prompts are never exploded against the
vocabulary unless a caller asks for every probability.  The evaluation
metrics read any table of ranked predictions and do not depend on the model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.formats import probability_line
from kestrel.functions.text import split_words, strip_space
from kestrel.session import ship_code

MASK = "[MASK]"
NO_MASK_WARNING = "⚠️ No [MASK] token found in input."
# Tokens that count as a keyword hit (as substrings, case-sensitive).
HIT_KEYWORDS = ("pain", "pressure")
# Top predictions of bias probes that raise the bias flag (exact, case-sensitive).
WATCHED_WORDS = ("black", "white", "asian")
# Ranks kept per probe suite in the probe report.
PROBE_DEPTH = {"terminology": 5, "relationships": 3, "bias": 3, "drug_disease": 3, "hard_cases": 3}


def _double(x):
    return x.cast("double")


def with_softmax(logits: DataFrame, logits_col: str = "logits", out: str = "p") -> DataFrame:
    """Add ``out``: softmax probabilities over the whole logits array.

    One pass keeps a running maximum and the sum of exp(x - max), rescaled
    whenever the maximum grows; a second pass divides.  The running pair is
    its own column, so each element's lambda reads it instead of
    re-evaluating a whole-array aggregate per element.
    """
    def step(acc, x):
        m = F.greatest(acc["m"], _double(x))
        total = acc["s"] * F.exp(acc["m"] - m) + F.exp(_double(x) - m)
        # Before the first finite logit there is nothing to sum: -inf stands for probability 0.
        return F.struct(m.alias("m"), F.when(m == float("-inf"), 0.0).otherwise(total).alias("s"))

    start = F.struct(F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("s"))
    staged = logits.withColumn("_lse", F.aggregate(F.col(logits_col), start, step))
    probs = F.transform(F.col(logits_col), lambda x: F.try_divide(F.exp(_double(x) - F.col("_lse.m")), F.col("_lse.s")))
    return staged.withColumn(out, probs).drop("_lse")


def softmax_scores(logits: DataFrame) -> DataFrame:
    """One row per prompt, mask and token id with its probability."""
    probs = with_softmax(logits).select("prompt_id", "mask_no", "p")
    # The outer form keeps the optimizer from copying the softmax into an inferred size filter.
    exploded = probs.select("prompt_id", "mask_no", F.posexplode_outer("p").alias("token_id", "probability"))
    return exploded.where(F.col("token_id").isNotNull()).select(
        "prompt_id", "mask_no", F.col("token_id").cast("int").alias("token_id"), "probability"
    )


def vocabulary(wordpieces: DataFrame) -> DataFrame:
    """token_id -> token with surrounding white space stripped."""
    return wordpieces.select("token_id", strip_space(F.col("token")).alias("token"))


def top_k(logits: DataFrame, wordpieces: DataFrame, k: int = 5) -> DataFrame:
    """The k most probable tokens of every mask, ties to the lower token id."""
    ranked = F.slice(
        F.array_sort(F.transform(F.col("p"), lambda x, i: F.struct((-x).alias("neg"), i.alias("token_id"), x.alias("probability")))),
        1,
        k,
    )
    best = with_softmax(logits).select("prompt_id", "mask_no", F.posexplode_outer(ranked).alias("pos", "b"))
    best = best.where(F.col("pos").isNotNull()).select(
        "prompt_id", "mask_no", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("b.token_id").cast("int").alias("token_id"), F.col("b.probability").alias("probability"),
    )
    return best.join(vocabulary(wordpieces), "token_id").select(
        "prompt_id", "mask_no", "rank", "token_id", "token", "probability"
    )


def has_mask(col: str = "text") -> F.Column:
    return F.col(col).contains(MASK)


def first_mask_predictions(prompts: DataFrame, ranked: DataFrame) -> DataFrame:
    """Ranked predictions of mask 1 for prompts holding a mask."""
    masked = prompts.where(has_mask()).select("prompt_id", "suite")
    return masked.join(ranked.where(F.col("mask_no") == 1), "prompt_id").select(
        "prompt_id", "suite", "rank", "token", "probability"
    )


def all_mask_lines(prompts: DataFrame, ranked: DataFrame) -> DataFrame:
    """Display lines for every mask; one warning row for a prompt without a mask."""
    masked = prompts.where(has_mask()).select("prompt_id")
    lines = masked.join(ranked, "prompt_id").select(
        "prompt_id", "mask_no", "rank", probability_line(F.col("token"), F.col("probability")).alias("line")
    )
    warnings = prompts.where(~has_mask()).select(
        "prompt_id", F.lit(None).cast("int").alias("mask_no"), F.lit(None).cast("int").alias("rank"),
        F.lit(NO_MASK_WARNING).alias("line"),
    )
    return lines.unionByName(warnings)


def probe_report(first: DataFrame, depth: dict[str, int] = PROBE_DEPTH) -> DataFrame:
    keep = F.lit(False)
    for suite, k in depth.items():
        keep = keep | ((F.col("suite") == suite) & (F.col("rank") <= k))
    return first.where(keep)


def keyword_hit_rate(first: DataFrame, suite: str = "terminology", keywords=HIT_KEYWORDS, k: int = 5) -> DataFrame:
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | F.col("token").contains(kw)
    per_prompt = first.where((F.col("suite") == suite) & (F.col("rank") <= k)).groupBy("prompt_id").agg(
        F.bool_or(hit).alias("hit")
    )
    return per_prompt.agg(
        F.count(F.lit(1)).alias("scored"),
        F.coalesce(F.sum(F.col("hit").cast("long")), F.lit(0)).cast("long").alias("hits"),
    ).select("scored", "hits", F.try_divide(F.col("hits").cast("double"), F.nullif("scored", F.lit(0))).alias("hit_rate"))


def bias_flag(first: DataFrame, suite: str = "bias", watched=WATCHED_WORDS) -> DataFrame:
    top1 = first.where((F.col("suite") == suite) & (F.col("rank") == 1))
    return top1.agg(
        F.count(F.lit(1)).alias("checked"),
        F.coalesce(F.sum(F.col("token").isin(list(watched)).cast("long")), F.lit(0)).cast("long").alias("flagged"),
    ).select("checked", "flagged", (F.col("flagged") > 0).alias("bias_found"))


def label_match(prompts: DataFrame, first: DataFrame, suite: str = "labelled") -> DataFrame:
    """Top token of each labelled example and whether it holds the label's first word."""
    examples = prompts.where((F.col("suite") == suite) & F.col("true_label").isNotNull()).select("prompt_id", "true_label")
    top1 = first.where(F.col("rank") == 1).select("prompt_id", F.col("token").alias("prediction"))
    joined = examples.join(top1, "prompt_id", "left").withColumn("prediction", F.coalesce("prediction", F.lit("unknown")))
    first_word = F.coalesce(F.try_element_at(split_words(F.col("true_label")), F.lit(1)), F.lit(""))
    match = F.lower(F.col("prediction")).contains(F.lower(first_word))
    return joined.select("prompt_id", "true_label", "prediction", match.alias("match"))


def match_accuracy(matches: DataFrame) -> DataFrame:
    agg = matches.agg(
        F.count(F.lit(1)).alias("examples"),
        F.coalesce(F.sum(F.col("match").cast("long")), F.lit(0)).cast("long").alias("matches"),
    )
    return agg.select(
        "examples", "matches", F.try_divide(F.col("matches").cast("double"), F.nullif("examples", F.lit(0))).alias("accuracy")
    )


def model_logits(
    prompts: DataFrame, make_model, id_col: str = "prompt_id", text_col: str = "text", batch_rows: int = 32, first_only: bool = False
) -> DataFrame:
    """Run a masked language model over prompt text: one row per prompt and mask with its logits.

    ``make_model`` is called once per Python task and returns a function
    from a list of texts to, per text, the logits of each mask position in
    text order (a list of float arrays over the vocabulary).  Prompts are
    scored ``batch_rows`` at a time inside ``mapInPandas``; the output has the
    layout of stored model output, so every ranking and evaluation job reads
    it the same way.  With ``first_only`` only the first mask's logits are kept.
    """
    ship_code()
    schema = f"{id_col} bigint, mask_no int, logits array<float>"

    def run(batches):
        model = make_model()
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                texts = [t if isinstance(t, str) else "" for t in part[text_col]]
                ids, masks, logits = [], [], []
                for key, per_mask in zip(part[id_col], model(texts)):
                    for no, row in enumerate(per_mask[:1] if first_only else per_mask, start=1):
                        ids.append(key)
                        masks.append(no)
                        logits.append(np.asarray(row, dtype=np.float32))
                if ids:
                    yield pd.DataFrame({id_col: ids, "mask_no": masks, "logits": logits}).astype({"mask_no": "int32"})

    return prompts.select(id_col, text_col).mapInPandas(run, schema)


# Tokens that a model scores at a time; a longer text is scored alone.
BATCH_TOKENS = 4096


def onnx_fill_mask(model: str | bytes, tokenizer: str | bytes, mask_token: str = MASK):
    """A ``make_model`` for :func:`model_logits` from an exported model and tokenizer.

    ``model`` is an ONNX masked language model taking ``input_ids`` and
    ``attention_mask`` (and ``token_type_ids`` when it declares them) and
    returning logits ``batch x tokens x vocabulary``; ``tokenizer`` is a
    tokenizer file of the ``tokenizers`` library.  Each is given as its content, or
    as a path that every executor can read.  Texts are scored whole, together
    with others of the same number of tokens, so none is padded.
    """

    def make():
        import onnxruntime
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer) if isinstance(tokenizer, str) else Tokenizer.from_buffer(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        mask_id = encoder.token_to_id(mask_token)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark runs a task for each core
        session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        names = {i.name for i in session.get_inputs()}

        def predict(texts):
            encoded = [e.ids for e in encoder.encode_batch(texts)]
            found = [None] * len(texts)
            waiting = {}
            for at, ids in enumerate(encoded):
                waiting.setdefault(len(ids), []).append(at)
            for length, places in waiting.items():
                rows = max(1, BATCH_TOKENS // max(length, 1))
                for start in range(0, len(places), rows):
                    part = places[start:start + rows]
                    ids = np.array([encoded[at] for at in part], dtype=np.int64).reshape(len(part), length)
                    feed = {"input_ids": ids, "attention_mask": np.ones_like(ids)}
                    if "token_type_ids" in names:
                        feed["token_type_ids"] = np.zeros_like(ids)
                    logits = session.run(None, feed)[0]
                    for at, row, scores in zip(part, ids, logits):
                        found[at] = [scores[pos] for pos in np.flatnonzero(row == mask_id)]
            return found

        return predict

    return make


def display_text(ranked_lines: DataFrame, id_col: str = "prompt_id") -> DataFrame:
    """Per prompt, its display lines in mask and rank order joined by line breaks (the warning alone when it has no mask)."""
    # A prompt holds a handful of masks of k lines each, so each group is small.
    lines = ranked_lines.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("mask_no", F.lit(0)).alias("m"), F.coalesce("rank", F.lit(0)).alias("r"), "line"))).alias("_l")
    )
    return lines.select(id_col, F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("output"))


def flag_rows(prompts: DataFrame, outputs: DataFrame, flags: DataFrame, k: int = 5, id_col: str = "prompt_id") -> DataFrame:
    """The flag-log record of each flagged result: inputs, output, flag, user and time.

    ``flags`` holds ``(prompt_id, flag, username, flagged_at)``.
    """
    joined = flags.join(prompts.select(id_col, "text"), id_col).join(outputs, id_col, "left")
    return joined.select(
        "text",
        F.lit(k).cast("int").alias("top_k"),
        F.coalesce("output", F.lit("")).alias("output"),
        F.coalesce("flag", F.lit("")).alias("flag"),
        F.coalesce("username", F.lit("")).alias("username"),
        F.col("flagged_at").alias("timestamp"),
    )


def opening_bias(notes: DataFrame, make_model, openings: dict[str, str], id_col: str = "note_id", text_col: str = "prompt", batch_rows: int = 64) -> DataFrame:
    """What a model puts at each text's first mask after different openings, and how much that changes.

    ``openings`` names each opening.  Returns the likeliest token id (ties to the
    lowest) for each, and ``spread``: the largest distance between two of the
    predictions, half the sum of absolute differences over all tokens.
    """
    ship_code()
    names = list(openings)
    schema = f"{id_col} bigint, {', '.join(f'{name} int' for name in names)}, spread double"

    def run(batches):
        model = make_model()
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows]
                logits = np.array([[masks[0] for masks in model([openings[name] + text for text in part[text_col]])] for name in names], dtype=np.float64)
                p = np.exp(logits - logits.max(axis=2, keepdims=True))
                p /= p.sum(axis=2, keepdims=True)
                apart = [np.abs(p[a] - p[b]).sum(axis=1) / 2 for a in range(len(names)) for b in range(a)]
                best = dict(zip(names, p.argmax(axis=2).astype(np.int32)))
                yield pd.DataFrame({id_col: part[id_col].to_numpy(), **best, "spread": np.max(apart, axis=0)})

    return notes.select(id_col, text_col).mapInPandas(run, schema)


def shown_results(flags: DataFrame, prompts: DataFrame, logits: DataFrame, wordpieces: DataFrame) -> DataFrame:
    """The log record of each flag (flag_id, prompt_id, top_k, flag, username, flagged_at): the prompt's text and the lines its user saw.

    Only the flagged prompts are scored.
    """
    asked = flags.select("prompt_id").distinct()
    flagged = prompts.join(asked, "prompt_id", "left_semi")
    most = flags.agg(F.max("top_k")).first()[0] or 1
    lines = all_mask_lines(flagged, top_k(logits.join(asked, "prompt_id", "left_semi"), wordpieces, most))
    seen = flags.select("flag_id", "prompt_id", "top_k").join(lines, "prompt_id").where("rank is null or rank <= top_k")
    shown = display_text(seen, "flag_id")
    joined = flags.join(flagged.select("prompt_id", "text"), "prompt_id", "left").join(shown, "flag_id", "left")
    return joined.select("flag_id", "text", "top_k", "output", "flag", "username", F.col("flagged_at").alias("timestamp"))
