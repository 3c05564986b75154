import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from kestrel.operators.spelling import correct_spelling, near, nearest_words, within_edits
from kestrel.plans import suggestion
from kestrel.session import ship_code


def one_edit(word, letters):
    """Every word that one edit or none turns ``word`` into."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {word}
        | {a + c + b for a, b in cuts for c in letters}
        | {a + b[1:] for a, b in cuts}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
        | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    )


def test_edits_match_a_search_over_all_words():
    words = ["".join(letters) for n in range(5) for letters in product("abc", repeat=n)]
    for a in words:
        once = one_edit(a, "abc")
        twice = set().union(*(one_edit(w, "abc") for w in once))
        for b in words:
            assert within_edits(a, b, 1) == (b in once), (a, b)
            assert within_edits(a, b, 2) == (b in twice), (a, b)


def test_columns_count_edits_like_plain_words(spark):
    words = ["".join(letters) for n in range(5) for letters in product("abc", repeat=n)] + ["héllo", "hlélo", "éhllo", "ehlo"]
    one = spark.createDataFrame([(w,) for w in words], "a string")
    pairs = one.crossJoin(one.withColumnRenamed("a", "b"))
    for r in pairs.select("a", "b", *[near(F.col("a"), F.col("b"), n).alias(f"n{n}") for n in (1, 2)]).collect():
        assert (r.n1, r.n2) == (within_edits(r.a, r.b, 1), within_edits(r.a, r.b, 2)), r


def test_nearest_words_match_brute_force(spark):
    ship_code()
    rng = random.Random(3)
    known = {"".join(rng.choices("abcdé", k=rng.randint(1, 7))): rng.randint(1, 4) for _ in range(150)}
    stem = "".join(rng.choices("abcdefgh", k=40))
    known |= {stem: 1, stem[1:]: 2, stem[:20] + "x" + stem[20:]: 1, stem * 3: 1}
    # Made-up typing errors, in short words and in words longer than what their keys keep.
    typed = {"".join(rng.choices("abcdé", k=rng.randint(1, 8))) for _ in range(150)}
    typed |= {stem[:15] + stem[16:], stem[1] + stem[0] + stem[2:-1], "zz" + stem, "zzz" + stem, stem[:14] + stem[15] + stem[14] + stem[16:]}
    typed -= known.keys()
    want = []
    for word in typed:
        ranked = [(edits, -count, w) for edits in (1, 2) for w, count in known.items() if within_edits(word, w, edits)]
        if ranked:
            want.append((word, min(ranked)[2]))
    vocabulary = spark.createDataFrame(list(known.items()), "word string, count long")
    found = nearest_words(spark.createDataFrame([(w,) for w in typed], "word string"), vocabulary)
    assert sorted(map(tuple, found.select("word", "nearest").collect())) == sorted(want)


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, ("", 0, 0)),
        ("", ("", 0, 0)),
        ("  \t ", ("", 0, 0)),
        ("The  hen", ("The hen", 0, 0)),
        ("teh hne!", ("the hen", 2, 2)),
        ("... teh ?", ("... the ?", 1, 1)),
        ("Xylophone, the", ("Xylophone, the", 1, 0)),
        ("hex", ("hen", 1, 1)),  # "hem" is as near, but rarer
        ("then the then", ("the the the", 2, 2)),
    ],
)
def test_texts_are_corrected(spark, text, expected):
    ship_code()
    vocabulary = spark.createDataFrame([("the", 9), ("hen", 2), ("hem", 1)], "word string, count long")
    events = spark.createDataFrame([(1, text)], "event_id long, text string")
    assert [tuple(r)[1:] for r in correct_spelling(events, vocabulary).collect()] == [expected]


def test_odd_events_are_corrected_together(spark):
    vocabulary = spark.createDataFrame([("the", 9), ("hen", 2)], "word string, count long")
    # Made-up events: a null id, an id that comes twice, null, blank and repeated texts.
    rows = [(None, "teh"), (1, "teh hen"), (1, "teh hen"), (2, None), (3, " "), (4, "teh ?"), (5, "teh ?"), (6, "qqqqqq")]
    events = spark.createDataFrame(rows, "event_id long, text string")
    assert {tuple(r) for r in correct_spelling(events, vocabulary).collect()} == {
        (None, "the", 1, 1), (1, "the the hen hen", 2, 2), (2, "", 0, 0), (3, "", 0, 0), (4, "the ?", 1, 1), (5, "the ?", 1, 1), (6, "qqqqqq", 1, 0),
    }


def test_texts_are_not_split_again_for_each_lookup(spark):
    vocabulary = spark.createDataFrame([("the", 9), ("hen", 2)], "word string, count long")
    events = spark.createDataFrame([(1, "teh hen")], "event_id long, text string")
    plan = correct_spelling(events, vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate posexplode") <= 2


def test_without_a_corpus_or_events(spark):
    ship_code()
    none = spark.createDataFrame([], "word string, count long")
    events = spark.createDataFrame([(1, "teh hen")], "event_id long, text string")
    assert [tuple(r) for r in correct_spelling(events, none).collect()] == [(1, "teh hen", 2, 0)]
    assert correct_spelling(events.where("false"), none).count() == 0


def test_correcting_again_changes_nothing(spark, sf0001):
    once = suggestion.correct_typed_spelling(spark, sf0001).cache()
    again = correct_spelling(once.select("event_id", F.col("corrected_text").alias("text")), suggestion.word_counts(spark, sf0001))
    assert_same_rows(again.select("event_id", "corrected_text"), once.select("event_id", "corrected_text").toPandas())
    assert once.where("replaced > errors").count() == 0
    assert once.where("replaced > 0").count() > 0
    once.unpersist()
