import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from kestrel.operators import ngrams
from kestrel.plans import suggestion, suggestion_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        ("corpus_tokens", suggestion_sql.CORPUS_TOKENS_SQL),
        ("vocabulary_index", suggestion_sql.VOCABULARY_INDEX_SQL),
        ("ngram_counts", suggestion_sql.NGRAM_COUNTS_SQL),
        ("ngram_suggest", suggestion_sql.NGRAM_SUGGEST_SQL),
        ("autocorrect_last_word", suggestion_sql.AUTOCORRECT_LAST_WORD_SQL),
        ("accept_suggestion", suggestion_sql.ACCEPT_SUGGESTION_SQL),
        ("training_sequences", suggestion_sql.TRAINING_SEQUENCES_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(getattr(suggestion, job)(spark, sf001), duck(sql, sf001))


def test_ngram_rows_of_whole_job(spark, sf001):
    whole = suggestion.correct_and_suggest(spark, sf001)
    ngram_ids = suggestion._events(spark, sf001).where("method = 'ngram'").select("event_id")
    assert_same_rows(whole.join(ngram_ids, "event_id", "left_semi"), duck(suggestion_sql.CORRECT_AND_SUGGEST_NGRAM_SQL, sf001))


CORPUS = [(1, "The red hen sits."), (2, "the red fox runs"), (3, "a red fox sits"), (4, "the big fox"), (5, "Don't run")]


@pytest.fixture(scope="module")
def models(spark):
    corpus = spark.createDataFrame(CORPUS, "sentence_id long, text string")
    tokens = ngrams.corpus_tokens(corpus)
    vocab = ngrams.vocabulary_index(tokens)
    counts = ngrams.ngram_counts(corpus)
    return corpus, tokens, vocab, counts, ngrams.top_followers(counts)


def test_vocabulary_and_counts(models):
    corpus, tokens, vocab, counts, _ = models
    assert [r.word for r in vocab.orderBy("word_id").collect()] == "a big dont fox hen red run runs sits the".split()
    assert tokens.count() == 17
    per_n = {r.n: r.c for r in counts.groupBy("n").agg(F.sum("count").alias("c")).collect()}
    assert per_n == {2: 22, 3: 22}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", ["the", "a", "dont"]),
        ("The", ["red", "big"]),
        ("the red", ["hen", "fox"]),
        ("big fox", []),
        ("zzz red", ["fox", "hen"]),
        ("zzz fox", ["runs", "sits"]),
        ("zzz qqq", ["the", "and", "to"]),
    ],
)
def test_suggestions_with_backoff(spark, models, text, expected):
    followers = models[4]
    inputs = spark.createDataFrame([(1, text)], "event_id long, text string")
    assert ngrams.suggest_next_words(inputs, followers).first().words == expected


@pytest.mark.parametrize(
    "word, expected, score",
    [("fox", "fox", None), ("Fox,", "fox", 1.0), ("foxx", "a", 0.0), ("red-hen", "hen", 2 ** -0.5), ("don't", "a", 0.0)],
)
def test_autocorrect(spark, models, word, expected, score):
    vocab = models[2]
    words = spark.createDataFrame([(word,)], "last_word string")
    row = ngrams.autocorrect_words(words, vocab).first()
    assert row.corrected == expected
    assert (row.score is None) if score is None else abs(row.score - score) < 1e-12


def test_training_windows_cross_sentences_and_blocks(spark, models):
    _, tokens, vocab, _, _ = models
    ids = ngrams.token_ids(tokens, vocab)
    full = ngrams.training_sequences(ids).orderBy("seq_no").collect()
    small_blocks = ngrams.training_sequences(ids, block=6).orderBy("seq_no").collect()
    assert len(full) == 12 and full == small_blocks
    stream = [r.id for r in ids.orderBy("g").collect()]
    assert all(r.context_ids == stream[r.seq_no:r.seq_no + 5] and r.next_id == stream[r.seq_no + 5] for r in full)


def test_correct_text_rejoins_only_on_change(spark, models):
    vocab = models[2]
    events = spark.createDataFrame(
        [(1, "the  red   Fox,", "ngram"), (2, "the  red  fox", "ngram"), (3, None, "ngram"), (4, "   ", None)],
        "event_id long, text string, method string",
    )
    got = {r.event_id: r.corrected_text for r in ngrams.correct_text(events, vocab).collect()}
    assert got == {1: "the red fox", 2: "the  red  fox", 3: "", 4: "   "}


def test_ngram_vocabulary_adds_boundary_markers(spark):
    from kestrel.operators import ngrams

    corpus = spark.createDataFrame([(1, "The red hen."), (2, None)], "sentence_id bigint, text string")
    words = {r.word for r in ngrams.ngram_vocabulary(ngrams.corpus_tokens(corpus)).collect()}
    assert words == {"the", "red", "hen", "<s>", "</s>"}


def test_text_files_one_row_per_file(spark, tmp_path):
    from kestrel.sources.text import text_files

    for name, body in (("b.txt", "second\nfile"), ("a.txt", "first file\n")):
        (tmp_path / name).write_text(body)
    rows = sorted((r.doc_id, r.path.rsplit("/", 1)[-1], r.text) for r in text_files(spark, str(tmp_path)).collect())
    assert rows == [(0, "a.txt", "first file\n"), (1, "b.txt", "second\nfile")]


def test_ngram_vocabulary_matches_sql(spark, sf001):
    from compare import assert_same_rows, duck
    from kestrel.plans import suggestion, suggestion_sql

    assert_same_rows(suggestion.ngram_vocabulary(spark, sf001), duck(suggestion_sql.NGRAM_VOCABULARY_SQL, sf001))


def test_autocorrect_can_keep_unmatched_words(spark):
    from kestrel.operators import ngrams

    vocab = spark.createDataFrame([("a", 0), ("fox", 1), ("hen", 2)], "word string, word_id int")
    words = spark.createDataFrame([("foxx",), ("Fox,",), ("red-hen",)], "last_word string")
    first = {r.last_word: (r.corrected, r.score) for r in ngrams.autocorrect_words(words, vocab).collect()}
    keep = {r.last_word: (r.corrected, r.score) for r in ngrams.autocorrect_words(words, vocab, on_no_match="keep").collect()}
    assert first["foxx"] == ("a", 0.0) and keep["foxx"] == ("foxx", 0.0)
    assert first["Fox,"][0] == keep["Fox,"][0] == "fox"
    assert first["red-hen"][0] == keep["red-hen"][0] == "hen"


def test_sentence_windows_stay_inside_sentences(spark):
    from kestrel.operators import ngrams

    corpus = spark.createDataFrame(
        [(1, "a b c d e f g"), (2, "a b c"), (3, "g f e d c b"), (4, None)], "sentence_id bigint, text string"
    )
    tokens = ngrams.corpus_tokens(corpus)
    vocab = ngrams.vocabulary_index(tokens)
    rows = sorted((r.sentence_id, r.start, list(r.context_ids), r.next_id) for r in ngrams.sentence_sequences(tokens, vocab).collect())
    # Vocabulary ids: a=0 ... g=6.
    assert rows == [(1, 0, [0, 1, 2, 3, 4], 5), (1, 1, [1, 2, 3, 4, 5], 6), (3, 0, [6, 5, 4, 3, 2], 1)]


@pytest.fixture
def typed_tables(spark, tmp_path):
    """The corpus and made-up typing events: repeated and null ids, null and blank texts, other methods."""
    events = [
        (1, "the  red", "ngram"), (1, "the  red", "ngram"), (2, None, "ngram"), (3, " \t ", "ngram"), (4, "big Fox,", "ngram"),
        (5, "the red", "neural"), (6, "the red", None), (None, "the red", "ngram"), (7, "zzz-red-red-fox", "ngram"), (8, "", "ngram"), (9, "zzz", "ngram"),
    ]
    spark.createDataFrame(CORPUS + [(6, None)], "sentence_id long, text string").write.parquet(str(tmp_path / "sentences.parquet"))
    spark.createDataFrame(events, "event_id long, text string, method string").write.parquet(str(tmp_path / "typing_events.parquet"))
    return str(tmp_path)


def test_accepted_suggestions_of_odd_events(spark, typed_tables):
    rows = sorted(tuple(r) for r in suggestion.accept_suggestion(spark, typed_tables).collect())
    assert rows == [
        (1, 1, "the  red hen"), (1, 2, "the  red fox"),
        (7, 1, "zzz-red-red-fox fox"), (7, 2, "zzz-red-red-fox hen"),
        (9, 1, "zzz red"),
    ]


def test_accepting_suggestions_shuffles_the_events_once(spark, typed_tables):
    accepted = suggestion.accept_suggestion(spark, typed_tables)
    accepted.collect()
    final = accepted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReadSchema: struct<event_id:") == 1


def test_followers_of_single_words(spark, models):
    counts = ngrams.ngram_counts(models[0], orders=(1, 2))
    words = {(r.n, *r.context): r.words for r in ngrams.top_followers(counts).collect()}
    assert words[1,] == ["the", "red"] and words[2, "red"] == ["fox", "hen"]
