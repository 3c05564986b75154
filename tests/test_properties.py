"""Property tests: laws that hold for any input, checked on generated rows."""

import datetime as dt
import math
import re
import unicodedata

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import ngrams, regression

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

words = st.sampled_from(["the", "The", "red", "fox,", "Café", "l'été_2", "a", "", "  ", "\t"])
sentences = st.lists(st.one_of(st.none(), st.lists(words, max_size=8).map(" ".join)), min_size=1, max_size=12)


@SETTINGS
@given(keys=st.sets(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=300), parts=st.integers(1, 7))
def test_split_is_exact_and_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    a = {r.k: r.is_test for r in regression.split_flags(df, "k").collect()}
    b = {r.k: r.is_test for r in regression.split_flags(df.repartition(parts), "k").collect()}
    assert a == b and set(a) == set(keys)
    assert sum(a.values()) == math.ceil(0.2 * len(keys))


@SETTINGS
@given(texts=sentences)
def test_ngram_counts_add_up_to_tokens_plus_sentences(spark, texts):
    corpus = spark.createDataFrame(list(enumerate(texts)), "sentence_id long, text string")
    tokens = ngrams.corpus_tokens(corpus).count()
    non_null = sum(t is not None for t in texts)
    counts = ngrams.ngram_counts(corpus).groupBy("n").agg(F.sum("count").alias("c")).collect()
    totals = {r.n: r.c for r in counts}
    for n in (2, 3):
        assert totals.get(n, 0) == tokens + non_null


cells = st.lists(
    st.tuples(st.sampled_from(["X", "Y", "x"]), st.sampled_from(["a", "b", "a "]), st.integers(-500, 500)),
    min_size=1, max_size=30,
)


digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
numbers = st.builds(
    lambda ws1, sign, whole, frac, exp, ws2: f"{ws1}{sign}{whole}{frac}{exp}{ws2}",
    st.sampled_from(["", " ", "\t", " "]),
    st.sampled_from(["", "+", "-"]),
    digits,
    st.one_of(st.just(""), digits.map(lambda d: "." + d), st.just(".")),
    st.one_of(st.just(""), st.builds(lambda e, s, d: f"{e}{s}{d}", st.sampled_from("eE"), st.sampled_from(["", "+", "-"]), st.text(alphabet="0123", min_size=1, max_size=2))),
    st.sampled_from(["", " ", "\n"]),
)
near_misses = st.sampled_from(["", " ", "NaN", "Infinity", "-inf", "12,5", "1_000", "1e", ".", "-", "0x1F", "1 2", "١٢", "۳.۵"])


def _python_rule(text):
    """The number rule written directly in Python: any script's decimal digits, trimmed, finite."""
    if text is None:
        return None
    ascii_text = "".join(str(unicodedata.decimal(c)) if unicodedata.decimal(c, None) is not None else c for c in text)
    body = ascii_text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", body):
        return None
    value = float(body)
    return value if math.isfinite(value) else None


@SETTINGS
@given(texts=st.lists(st.one_of(numbers, near_misses, st.none()), min_size=1, max_size=25))
def test_number_parsing_matches_the_rule(spark, texts):
    from kestrel.functions.numbers import parse_number

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = _python_rule(t)
        assert (got[i] is None) == (want is None), (t, got[i], want)
        if want is not None:
            assert math.isclose(got[i], want, rel_tol=1e-15), (t, got[i], want)


dates = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2024)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 31), st.integers(1999, 2024)),
    st.sampled_from(["", "N/A", "2022-05-13", "2/30/2021", "2/29/2020", "2/29/2021", "1/5/20", " 1/5/2020", "1/5/2020 "]),
)


def _python_date(text):
    """Midnight of a real M/D/YYYY calendar day, else None."""
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(p) for p in text.split("/"))
    try:
        return dt.datetime(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(texts=st.lists(st.one_of(dates, st.none()), min_size=1, max_size=25))
def test_order_dates_parse_as_calendar_days(spark, texts):
    from kestrel.functions.dates import parse_mdy_midnight

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_mdy_midnight(F.col("t")).alias("v")).collect()}
    assert got == {i: _python_date(t) for i, t in enumerate(texts)}


texts = st.text(alphabet=st.sampled_from(list("aZé_9²٣ß' -,.!\t\n  ́Ωж中") + ["\x1c"]), max_size=30)


@SETTINGS
@given(samples=st.lists(st.one_of(texts, st.none()), min_size=1, max_size=20))
def test_tokens_follow_unicode_word_rules(spark, samples):
    from kestrel.functions.text import tokenize

    df = spark.createDataFrame(list(enumerate(samples)), "i int, t string")
    got = {r.i: r.tok for r in df.select("i", tokenize(F.col("t")).alias("tok")).collect()}
    for i, t in enumerate(samples):
        want = None if t is None else re.sub(r"[^\w\s]", "", t.lower()).split()
        assert got[i] == want, (t, got[i], want)


logit_rows = st.lists(
    st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, width=32), min_size=1, max_size=40),
    min_size=1, max_size=8,
)


@SETTINGS
@given(rows=logit_rows)
def test_softmax_is_stable_and_sums_to_one(spark, rows):
    from kestrel.operators import fillmask

    df = spark.createDataFrame([(i, 1, r) for i, r in enumerate(rows)], "prompt_id long, mask_no int, logits array<float>")
    got = {r.prompt_id: r.p for r in fillmask.with_softmax(df).collect()}
    for i, r in enumerate(rows):
        x = np.asarray(r, dtype=np.float64)
        want = np.exp(x - x.max()) / np.exp(x - x.max()).sum()
        assert np.allclose(got[i], want, rtol=1e-9, atol=1e-12) and abs(sum(got[i]) - 1.0) < 1e-9
