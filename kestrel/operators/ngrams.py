"""The typing assistant's language models, as DataFrame operators.

Corpus ``(sentence_id, text)`` -> tokens -> vocabulary, n-gram follower
counts, next-word suggestions with backoff, and last-word autocorrection.
Order-sensitive rules (ties to the first occurrence, sorted vocabulary)
carry explicit keys; Spark has no implicit row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import WORD_CLASS, is_blank, split_words, tokenize
from kestrel.operators.joins import join_frequent
from kestrel.operators.ranking import global_index, top_k_per_group

START, END = "<s>", "</s>"
# Suggested when no stored context matches at any order.
FALLBACK_WORDS = ("the", "and", "to")

# First occurrences are packed into one exact decimal so that a plain hash
# aggregate (min) can carry them: (sentence_id + 2^63) * 10^10 + index.
_ID_SHIFT = 1 << 63
_POS_SCALE = 10**10
_PACK = "decimal(38,0)"


def corpus_tokens(corpus: DataFrame, id_col: str = "sentence_id", text_col: str = "text") -> DataFrame:
    """One row per token: id, 0-based position and token of the normalised text."""
    return corpus.select(
        F.col(id_col).alias(id_col), F.posexplode(tokenize(F.col(text_col))).alias("pos", "token")
    ).select(id_col, F.col("pos").cast("int").alias("pos"), "token")


def vocabulary_index(tokens: DataFrame) -> DataFrame:
    """Distinct tokens numbered from 0 in code-point order."""
    words = tokens.select(F.col("token").alias("word")).distinct()
    return global_index(words, ["word"], name="word_id").select(
        "word", F.col("word_id").cast("int").alias("word_id")
    )


def ngram_vocabulary(tokens: DataFrame) -> DataFrame:
    """Every word the n-gram model can hold: the corpus tokens and the two boundary markers."""
    markers = tokens.sparkSession.createDataFrame([(START,), (END,)], "word string")
    return tokens.select(F.col("token").alias("word")).unionByName(markers).distinct()


def _pack_first(sentence_id, index):
    shifted = sentence_id.cast(_PACK) + F.lit(str(_ID_SHIFT)).cast(_PACK)
    return shifted * F.lit(_POS_SCALE).cast(_PACK) + index.cast(_PACK)


def ngram_counts(corpus: DataFrame, orders=(2, 3), id_col: str = "sentence_id", text_col: str = "text") -> DataFrame:
    """Follower counts of each (n-1)-word context within padded sentences.

    Each non-null sentence is padded with n-1 start markers and one end
    marker; every window of n padded tokens is one occurrence.  The earliest
    occurrence (sentence id, then start index) is kept for tie-breaks.
    Partial aggregation on the map side keeps hot contexts (the start
    context is in every sentence) to one row per task before the shuffle.
    """
    toks = corpus.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("sid"), tokenize(F.col(text_col)).alias("toks")
    )
    occ = toks.select("sid", "toks", F.explode(F.array(*[F.lit(n) for n in orders])).alias("n"))
    padded = F.concat(F.array_repeat(F.lit(START), F.col("n") - 1), F.col("toks"), F.array(F.lit(END)))
    occ = occ.select("sid", "n", padded.alias("p"))
    occ = occ.select(
        "sid",
        "n",
        "p",
        F.explode(F.sequence(F.lit(0), F.size("p") - F.col("n"))).alias("i"),
    )
    occ = occ.select(
        "sid",
        F.col("n").cast("int").alias("n"),
        F.col("i").cast("int").alias("i"),
        F.slice("p", F.col("i") + 1, F.col("n") - 1).alias("context"),
        F.element_at("p", F.col("i") + F.col("n")).alias("next_word"),
    )
    return merge_ngram_counts(
        occ.select("n", "context", "next_word", F.lit(1).cast("bigint").alias("count"),
                   _pack_first(F.col("sid"), F.col("i")).alias("first"))
    )


def merge_ngram_counts(partials: DataFrame) -> DataFrame:
    """Add up partial counts (n, context, next_word, count, first) into final counts.

    Words hold no white space, so an n-gram is grouped as one string, which is
    narrower in the shuffle than an array and a word.
    """
    agg = partials.groupBy(F.concat_ws(" ", "context", "next_word").alias("ngram")).agg(
        F.sum("count").alias("count"), F.min("first").alias("first")
    )
    words = F.split("ngram", " ")
    agg = agg.select(
        F.size(words).alias("n"), F.slice(words, 1, F.size(words) - 1).alias("context"),
        F.element_at(words, -1).alias("next_word"), "count", "first",
    )
    scale = F.lit(_POS_SCALE).cast(_PACK)
    sid = (F.floor(F.col("first") / scale) - F.lit(str(_ID_SHIFT)).cast(_PACK)).cast("bigint")
    idx = (F.col("first") % scale).cast("int")
    return agg.select("n", "context", "next_word", "count", sid.alias("first_sentence_id"), idx.alias("first_index"))


def packed_first(counts: DataFrame) -> DataFrame:
    """Counts with their first occurrence packed again, ready for :func:`merge_ngram_counts`."""
    return counts.select(
        "n", "context", "next_word", "count",
        _pack_first(F.col("first_sentence_id"), F.col("first_index")).alias("first"),
    )


def top_followers(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per (n, context): the ``k`` most frequent followers, ties to the first seen,
    with the end marker removed after the cut (so 0..k words)."""
    # As in merge_ngram_counts, a context moves as one string.
    ranked = top_k_per_group(
        counts.withColumn("context", F.concat_ws(" ", "context")), ["n", "context"],
        [F.desc("count"), F.asc("first_sentence_id"), F.asc("first_index")], k,
    )
    grouped = ranked.groupBy("n", "context").agg(
        F.array_sort(F.collect_list(F.struct("rank", "next_word"))).alias("ranked")
    )
    words = F.filter(F.transform("ranked", lambda r: r["next_word"]), lambda w: w != F.lit(END))
    return grouped.select("n", F.array_remove(F.split("context", " "), "").alias("context"), words.alias("words"))


def suggest_next_words(inputs: DataFrame, followers: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``words``: the suggestions for each input text.

    The trigram context is the last two tokens after left-padding with start
    markers; when it is unknown, the bigram context (last token) is tried,
    then the fixed fallback.  A known context with only the end marker gives
    an empty list and does not back off.
    """
    toks = tokenize(F.coalesce(F.col(text_col), F.lit("")))
    ctx3 = F.slice(F.concat(F.array(F.lit(START), F.lit(START)), toks), -2, 2)
    # Contexts meet as strings, as in merge_ngram_counts; the bigram context is the trigram's last word.
    context = F.concat_ws(" ", "context")
    base = inputs.withColumn("_ctx3", F.concat_ws(" ", ctx3))
    tri = followers.where("n = 3").select(context.alias("_ctx3"), F.col("words").alias("_w3"))
    bi = followers.where("n = 2").select(context.alias("_ctx2"), F.col("words").alias("_w2"))
    answered = base.join(tri, "_ctx3", "left").withColumn("_ctx2", F.substring_index("_ctx3", " ", -1))
    joined = answered.join(bi, "_ctx2", "left")
    fallback = F.array(*[F.lit(w) for w in FALLBACK_WORDS])
    return joined.withColumn("words", F.coalesce("_w3", "_w2", fallback)).drop("_ctx3", "_ctx2", "_w3", "_w2")


def autocorrect_words(words: DataFrame, vocab: DataFrame, word_col: str = "last_word", on_no_match: str = "first") -> DataFrame:
    """Correct each distinct word against the vocabulary.

    Known words (exact, case-sensitive) stay, with a null score.  Other words
    are compared by cosine over term counts: terms are lower-cased maximal
    runs of two or more word characters, and a vocabulary word's only term is
    itself.  So the score of vocabulary word w is count(w) / norm of the
    input's in-vocabulary terms; the best score wins, ties to the lowest
    word_id, and a word with no known term (score 0) becomes word_id 0.
    This is an equi-join on shared terms: no input is compared with the whole
    vocabulary.  With ``on_no_match='keep'`` a word with no known term is
    kept as typed instead (still with score 0).
    """
    if on_no_match not in ("first", "keep"):
        raise ValueError("on_no_match must be 'first' or 'keep'")
    # Each distinct word looks up itself and its terms, in one join with the vocabulary.
    distinct = words.select(F.col(word_col).alias("w")).where(F.col("w").isNotNull()).distinct()
    terms = F.regexp_extract_all(F.lower("w"), F.lit(rf"(?U)[{WORD_CLASS}]{{2,}}"), 0)
    lookups = F.concat(
        F.array(F.struct(F.col("w").alias("word"), F.lit(False).alias("is_term"))),
        F.transform(terms, lambda t: F.struct(t.alias("word"), F.lit(True).alias("is_term"))),
    )
    asked = distinct.select("w", F.inline(lookups)).groupBy("w", "word", "is_term").agg(F.count(F.lit(1)).alias("c"))
    found = asked.join(vocab, "word", "left").withColumn("found", F.col("word_id").isNotNull())
    known_term = F.col("found") & F.col("is_term")
    scored = found.groupBy("w").agg(
        F.bool_or(F.col("found") & ~F.col("is_term")).alias("known"),
        F.min(F.when(known_term, F.struct(-F.col("c"), "word_id", "word", "c"))).alias("best"),
        F.sqrt(F.sum(F.when(known_term, F.col("c") * F.col("c")))).alias("norm"),
    )
    fallback = F.col("w") if on_no_match == "keep" else F.lit(vocab.agg(F.min("word")).first()[0])
    return scored.select(
        F.col("w").alias(word_col),
        F.when(F.col("known"), F.col("w")).otherwise(F.coalesce("best.word", fallback)).alias("corrected"),
        F.when(~F.col("known"), F.coalesce(F.col("best.c") / F.col("norm"), F.lit(0.0))).alias("score"),
    )


def dedupe_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per key; rows sharing a key are copies of one delivery."""
    return events.dropDuplicates([key])


def autocorrect_last_word(events: DataFrame, vocab: DataFrame, on_no_match: str = "first") -> DataFrame:
    """Per event with visible text: its last piece, the correction and the score."""
    typed = events.where(F.col("text").isNotNull() & ~is_blank(F.col("text")))
    typed = typed.select("event_id", F.element_at(split_words(F.col("text")), -1).alias("last_word"))
    fixes = autocorrect_words(typed, vocab, on_no_match=on_no_match)
    return typed.join(fixes, "last_word").select("event_id", "last_word", "corrected", "score")


def correct_text(events: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``corrected_text``: the text with its last piece corrected.

    When the last piece changes the pieces are rejoined with single spaces,
    otherwise the text is kept as typed; null and blank text stay as they are
    (null as '').
    """
    fixes = autocorrect_last_word(events, vocab).select("event_id", "last_word", "corrected")
    joined = events.join(fixes, "event_id", "left")
    pieces = split_words(F.col("text"))
    rejoined = F.array_join(F.concat(F.slice(pieces, 1, F.size(pieces) - 1), F.array("corrected")), " ")
    text = F.coalesce(F.col("text"), F.lit(""))
    corrected = F.when(F.col("corrected").isNotNull() & (F.col("corrected") != F.col("last_word")), rejoined).otherwise(text)
    return joined.withColumn("corrected_text", corrected).drop("last_word", "corrected")


def training_sequences(ids: DataFrame, width: int = 5, block: int = 1 << 20) -> DataFrame:
    """Sliding windows over a numbered token stream ``(g, id)``.

    Example ``g - width`` has context ids ``g-width .. g-1`` and next id ``g``.
    Rows are cut into blocks of ``block`` positions; the last ``width`` rows
    of each block are copied into the next one, so every window lies inside
    one block and each block is one window partition.
    """
    if block <= width:
        raise ValueError("block must be larger than the window width")
    owned = ids.select((F.col("g") / F.lit(block)).cast("long").alias("blk"), "g", "id", F.lit(True).alias("own"))
    tail = ids.where((F.col("g") % F.lit(block)) >= F.lit(block - width)).select(
        ((F.col("g") / F.lit(block)).cast("long") + 1).alias("blk"), "g", "id", F.lit(False).alias("own")
    )
    w = Window.partitionBy("blk").orderBy("g").rowsBetween(-width, -1)
    windows = owned.unionByName(tail).withColumn("ctx", F.collect_list("id").over(w))
    return windows.where(F.col("own") & (F.col("g") >= width)).select(
        (F.col("g") - width).alias("seq_no"),
        F.col("ctx").cast("array<int>").alias("context_ids"),
        F.col("id").cast("int").alias("next_id"),
    )


def sentence_sequences(tokens: DataFrame, vocab: DataFrame, width: int = 5) -> DataFrame:
    """Windows that stay inside one sentence: ``(sentence_id, start, context_ids, next_id)``.

    Each sentence's ids are gathered in position order (one sentence per
    group) and every run of ``width`` ids with the id after it is one example;
    sentences of ``width`` tokens or fewer give none.
    """
    ids = tokens.join(vocab.withColumnRenamed("word", "token"), "token").select(
        "sentence_id", "pos", F.col("word_id").cast("int").alias("id")
    )
    per_sentence = ids.groupBy("sentence_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "id"))), lambda s: s["id"]).alias("ids")
    )
    starts = F.sequence(F.lit(0), F.size("ids") - F.lit(width + 1))
    windows = per_sentence.where(F.size("ids") > width).select("sentence_id", "ids", F.explode(starts).alias("start"))
    return windows.select(
        "sentence_id",
        F.col("start").cast("int").alias("start"),
        F.slice("ids", F.col("start") + 1, width).alias("context_ids"),
        F.element_at("ids", F.col("start") + width + 1).alias("next_id"),
    )


def token_ids(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """The corpus as one numbered stream ``(g, id)`` in (sentence_id, pos) order."""
    with_ids = join_frequent(tokens, vocab.withColumnRenamed("word", "token"), "token").select(
        "sentence_id", "pos", F.col("word_id").alias("id")
    )
    return global_index(with_ids, ["sentence_id", "pos"], name="g").select("g", "id")


def evaluate_suggestions(held_out: DataFrame, followers: DataFrame) -> DataFrame:
    """How often the suggestions hold the word that follows, by the context that answered.

    Every token of ``held_out`` (sentence_id, text) is one prediction from the
    tokens before it.  Equal predictions are counted first and looked up once.
    """
    asked = ngram_counts(held_out, orders=(3,)).where(F.col("next_word") != END)
    asked = asked.groupBy("context", "next_word").agg(F.sum("count").alias("count")).withColumn("last", F.slice("context", -1, 1))
    tri = followers.where("n = 3").select("context", F.col("words").alias("_w3"))
    bi = followers.where("n = 2").select(F.col("context").alias("last"), F.col("words").alias("_w2"))
    joined = asked.join(tri, "context", "left").join(bi, "last", "left")
    source = F.when(F.col("_w3").isNotNull(), "trigram").when(F.col("_w2").isNotNull(), "bigram").otherwise("default")
    words = F.coalesce("_w3", "_w2", F.array(*[F.lit(w) for w in FALLBACK_WORDS]))
    answered = joined.select(source.alias("source"), words.alias("words"), "next_word", "count")
    hits = lambda found: F.sum(F.when(found, F.col("count")).otherwise(0)).alias
    return answered.groupBy("source").agg(
        F.sum("count").alias("predictions"),
        hits(F.try_element_at("words", F.lit(1)) == F.col("next_word"))("top1"),
        hits(F.array_contains("words", F.col("next_word")))("top3"),
    )
