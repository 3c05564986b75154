"""The typing assistant as batch jobs over ``sentences`` and ``typing_events``.

Models are built from the corpus once (vocabulary, bigram and trigram
follower counts, top followers per context) and every keystroke event is
answered by joins against them: no event is compared with the whole
vocabulary and no model is held on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ngrams, neural, spelling
from kestrel.session import (
    latest_model_run,
    model_store,
    new_model_run,
    read_table,
    register_model_run,
    ship_code,
    stored_table,
    workspace,
    write_and_reload,
)

SENTENCES = "sentences"
# Part of the stored network's folder name; raise it when training changes.
NETWORK_FORMAT = 6
EVENTS = "typing_events"


def _corpus(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, SENTENCES).select("sentence_id", "text")


def _events(spark, tables_dir) -> DataFrame:
    return ngrams.dedupe_events(read_table(spark, tables_dir, EVENTS))


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ngrams.corpus_tokens(_corpus(spark, tables_dir))


# Part of the stored tables' folder names; raise it when the n-gram model or the vocabulary changes.
CORPUS_FORMAT = 1


def _stored(spark, tables_dir, kind, build) -> DataFrame:
    return stored_table(spark, kind, [read_table(spark, tables_dir, SENTENCES)], CORPUS_FORMAT, build)


def vocabulary_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's words and their numbers, stored at first use."""
    return _stored(spark, tables_dir, "vocabulary", lambda: ngrams.vocabulary_index(corpus_tokens(spark, tables_dir)))


def ngram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word the n-gram model can hold: corpus tokens plus the sentence boundary markers."""
    return ngrams.ngram_vocabulary(ngrams.corpus_tokens(_corpus(spark, tables_dir)))


def ngram_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The bigram and trigram counts of the corpus, stored at first use (or in the new folder ``out_path``)."""
    if out_path:
        return write_and_reload(ngrams.ngram_counts(_corpus(spark, tables_dir)), out_path)
    return _stored(spark, tables_dir, "ngram_counts", lambda: ngrams.ngram_counts(_corpus(spark, tables_dir)))


def _followers(spark, tables_dir) -> DataFrame:
    """The likeliest next words of each context, derived from the stored counts and stored too."""
    return _stored(spark, tables_dir, "followers", lambda: ngrams.top_followers(ngram_counts(spark, tables_dir), k=3))


def evaluate_ngram_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an n-gram model of four fifths of the sentences suggests the next word of the others."""
    held_out = F.col("sentence_id") % 5 == 0
    corpus = _corpus(spark, tables_dir)
    return ngrams.evaluate_suggestions(corpus.where(held_out), ngrams.top_followers(ngrams.ngram_counts(corpus.where(~held_out)), k=3))


def ngram_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three next words per event, from the stored n-gram model."""
    events = _events(spark, tables_dir).select("event_id", "text")
    suggested = ngrams.suggest_next_words(events, _followers(spark, tables_dir))
    return suggested.select("event_id", F.posexplode("words").alias("rank", "word")).select(
        "event_id", (F.col("rank") + 1).cast("int").alias("rank"), "word"
    )


def autocorrect_last_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = vocabulary_index(spark, tables_dir)
    return ngrams.autocorrect_last_word(_events(spark, tables_dir), vocab)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's words and how often each occurs, stored at first use."""
    build = lambda: corpus_tokens(spark, tables_dir).groupBy(F.col("token").alias("word")).count()
    return _stored(spark, tables_dir, "word_counts", build)


def correct_typed_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed text with its unknown words replaced by the corpus words nearest in spelling."""
    ship_code()
    return spelling.correct_spelling(_events(spark, tables_dir).select("event_id", "text"), word_counts(spark, tables_dir))


def suggestions_for(events: DataFrame, vocab: DataFrame, followers: DataFrame, neural=None, places: int = 4, keep: tuple = ()) -> DataFrame:
    """Corrected text and three suggestion slots for each event.

    Method exactly 'ngram' uses the n-gram model; any other method (null
    included) uses ``neural`` when given, a function mapping a DataFrame of
    ``(event_id, text)`` to ``(event_id, rank, word, probability)``; without
    one the neural slots stay empty.  Probabilities in the slots have ``places`` decimals.
    ``keep`` names columns of the events (text, method) to keep in the result.
    """
    corrected = ngrams.correct_text(events.select("event_id", "text", "method"), vocab)
    blank = F.col("text").isNull() | ~F.col("text").rlike(r"(?U)[^\s\x1c-\x1f]")
    is_ngram = F.coalesce(F.col("method") == F.lit("ngram"), F.lit(False))
    ngram_rows = ngrams.suggest_next_words(
        corrected.where(is_ngram & ~blank).select("event_id", F.col("corrected_text").alias("text")), followers
    ).select("event_id", F.col("words").alias("slots"))
    parts = [ngram_rows]
    if neural is not None:
        predicted = neural(corrected.where(~is_ngram & ~blank).select("event_id", F.col("corrected_text").alias("text")))
        line = F.concat(F.col("word"), F.lit(" ("), F.format_number("probability", places), F.lit(")"))
        neural_rows = predicted.groupBy("event_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))), lambda r: r["line"]).alias("slots")
        )
        parts.append(neural_rows)
    slots = parts[0]
    for p in parts[1:]:
        slots = slots.unionByName(p)
    joined = corrected.join(slots, "event_id", "left")
    def slot(i):
        return F.coalesce(F.try_element_at(F.col("slots"), F.lit(i)), F.lit(""))

    return joined.select(
        "event_id", *keep, "corrected_text",
        slot(1).alias("s1"), slot(2).alias("s2"), slot(3).alias("s3"),
    )


def correct_and_suggest(spark: SparkSession, tables_dir: str, neural=None) -> DataFrame:
    """Corrected text and three slots per event; neural slots use the stored network of the corpus
    (trained first when none is stored) unless ``neural`` is given."""
    vocab = vocabulary_index(spark, tables_dir)
    if neural is None:
        neural = neural_predictor(*stored_neural_model(spark, tables_dir))
    return suggestions_for(_events(spark, tables_dir), vocab, _followers(spark, tables_dir), neural)


def neural_correct_and_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`correct_and_suggest`, with the probabilities of the stored network in two decimals."""
    neural = neural_predictor(*stored_neural_model(spark, tables_dir))
    return suggestions_for(_events(spark, tables_dir), vocabulary_index(spark, tables_dir), _followers(spark, tables_dir), neural, places=2)


def accept_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty n-gram suggestion appended to the original typed text."""
    # Joins on the id drop null ids from some branches of the plan. Dropped from all, one exchange of the events serves all.
    events = _events(spark, tables_dir).where(F.col("event_id").isNotNull() & (F.col("method") == "ngram"))
    slots = suggestions_for(events, vocabulary_index(spark, tables_dir), _followers(spark, tables_dir), keep=("text",))
    long = slots.select(
        "event_id", "text",
        F.inline(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"s{i}").alias("s")) for i in (1, 2, 3)])),
    ).where(F.col("s") != "")
    return long.select(
        "event_id",
        F.col("slot").cast("int").alias("slot"),
        F.concat(F.coalesce("text", F.lit("")), F.lit(" "), F.substring_index("s", " (", 1)).alias("new_text"),
    )


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = ngrams.corpus_tokens(_corpus(spark, tables_dir))
    vocab = ngrams.vocabulary_index(tokens)
    return ngrams.training_sequences(ngrams.token_ids(tokens, vocab))


def train_neural_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings=None, per_sentence: bool = False
):
    """Fit the next-word network on the corpus and store it with its vocabulary.

    Training windows run over the whole corpus as one token stream, crossing
    sentence boundaries; with ``per_sentence`` they stay inside sentences.

    Stored under ``out_dir`` (a new folder), by default a new run of this
    corpus's model store (see :func:`neural_model_dir`).  Returns the weights, the stored vocabulary and
    the training history.
    """
    settings = settings or neural.FitSettings()
    store = None if out_dir or per_sentence else neural_model_dir(spark, tables_dir, settings)
    out = out_dir or (new_model_run(store) if store else workspace(spark, "neural_next_word"))
    tokens = ngrams.corpus_tokens(_corpus(spark, tables_dir))
    vocab = write_and_reload(ngrams.vocabulary_index(tokens), os.path.join(out, "vocabulary"))
    if per_sentence:
        windows = ngrams.sentence_sequences(tokens, vocab)
        sequences = windows.select(F.xxhash64("sentence_id", "start").alias("seq_no"), "context_ids", "next_id")
    else:
        sequences = ngrams.training_sequences(ngrams.token_ids(tokens, vocab))
    size = vocab.agg(F.max("word_id")).first()[0]
    params, history = neural.fit_next_word(sequences, (size or 0) + 1, out, settings)
    neural.save_params(spark, params, os.path.join(out, "model"))
    neural.history_frame(spark, history).write.parquet(os.path.join(out, "history"))
    if store:
        register_model_run(spark, store, out)
    return params, vocab, neural.history_frame(spark, history)


def neural_model_dir(spark: SparkSession, tables_dir: str, settings=None) -> str:
    """The model store of networks trained on this corpus with these settings (see :func:`model_store`)."""
    settings = settings or neural.FitSettings()
    return model_store(spark, "neural_next_word", read_table(spark, tables_dir, SENTENCES), NETWORK_FORMAT, settings)


def stored_neural_model(spark: SparkSession, tables_dir: str, settings=None):
    """The newest stored network of this corpus and its vocabulary, trained first if none is stored."""
    latest = latest_model_run(spark, neural_model_dir(spark, tables_dir, settings))
    if latest is None:
        params, vocab, _ = train_neural_model(spark, tables_dir, settings=settings)
        return params, vocab
    return neural.load_params(spark, os.path.join(latest, "model")), spark.read.parquet(os.path.join(latest, "vocabulary"))


def neural_next_word_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network and store it; one row per training round with its mean loss."""
    return train_neural_model(spark, tables_dir)[2]


def neural_training_report(spark: SparkSession, tables_dir: str, every: int = 10) -> DataFrame:
    """Loss of the stored network's training (trained first if none is stored) at every tenth pass.

    ``frequency_loss`` is the loss of always predicting by the words' frequencies.
    """
    stored_neural_model(spark, tables_dir)
    run = latest_model_run(spark, neural_model_dir(spark, tables_dir))
    history = spark.read.parquet(os.path.join(run, "history")).where(F.col("epoch") % every == 0)
    words = spark.read.parquet(os.path.join(run, "sequences")).groupBy("next_id").count()
    count, total = F.col("count"), F.sum("count")
    frequency = words.agg((F.ln(total) - F.try_divide(F.sum(count * F.ln(count)), total)).alias("frequency_loss"))
    return history.crossJoin(F.broadcast(frequency)).select("epoch", "examples", "mean_loss", "frequency_loss")


def neural_predictor(params, vocab: DataFrame, k: int = 3):
    """A function from ``(event_id, text)`` rows to their ``k`` likeliest next words."""
    def predict(events: DataFrame) -> DataFrame:
        return neural.predict_next_words(neural.context_ids(events, vocab), params, vocab, k)

    return predict


def neural_next_word_predict(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Three likeliest next words per typing event under the stored network of the corpus."""
    if model_dir:
        params = neural.load_params(spark, os.path.join(model_dir, "model"))
        vocab = spark.read.parquet(os.path.join(model_dir, "vocabulary"))
    else:
        params, vocab = stored_neural_model(spark, tables_dir)
    events = _events(spark, tables_dir).select("event_id", "text")
    return neural_predictor(params, vocab)(events)
