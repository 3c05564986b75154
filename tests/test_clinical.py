import pytest

from compare import assert_same_rows, duck
from kestrel.operators import clinical, fillmask
from kestrel.plans import clinical as jobs
from kestrel.plans import clinical_sql as sql

CASES = [
    ("extract_entities", sql.EXTRACT_ENTITIES_SQL),
    ("entity_report", sql.ENTITY_REPORT_SQL),
    ("term_frequency", sql.TERM_FREQUENCY_SQL),
    ("top_terms", sql.TOP_TERMS_SQL),
    ("build_cloze_prompts", sql.BUILD_CLOZE_PROMPTS_SQL),
    ("softmax_scores", sql.SOFTMAX_SCORES_SQL),
    ("fill_mask_top_k", sql.FILL_MASK_TOP_K_SQL),
    ("fill_mask_first", sql.FILL_MASK_FIRST_SQL),
    ("fill_mask_all", sql.FILL_MASK_ALL_SQL),
    ("probe_report", sql.PROBE_REPORT_SQL),
    ("keyword_hit_rate", sql.KEYWORD_HIT_RATE_SQL),
    ("bias_flag", sql.BIAS_FLAG_SQL),
    ("label_match", sql.LABEL_MATCH_SQL),
    ("match_accuracy", sql.MATCH_ACCURACY_SQL),
    ("evaluate_fill_mask_model", sql.EVALUATE_FILL_MASK_MODEL_SQL),
]


@pytest.mark.parametrize("job, query", CASES)
def test_jobs_match_reference_sql(spark, sf001, job, query):
    assert_same_rows(getattr(jobs, job)(spark, sf001), duck(query, sf001), tol=1e-9)


def test_entity_edges(spark):
    notes = spark.createDataFrame(
        [(1, "A 7-year-old, no Jaundice, 1.5 mg/dL, 9%"), (2, None), (3, "")], "note_id long, text string"
    )
    got = {(r.entity_type, r.match_no): r.value for r in clinical.extract_entities(notes).collect()}
    assert got == {("age", 1): "7", ("conditions", 1): "Jaundice", ("symptoms", 1): "Jaundice", ("values", 1): "5 mg/dL"}


def test_terms_need_five_ascii_letters(spark):
    notes = spark.createDataFrame([(1, "étions Alpha ab1cde four alpha")], "note_id long, text string")
    assert {(r["term"], r["count"]) for r in clinical.term_frequency(notes).collect()} == {("alpha", 2)}


def test_top_terms_ties_go_to_first_seen(spark):
    notes = spark.createDataFrame([(2, "apple"), (1, "yellow zebra yellow zebra")], "note_id long, text string")
    assert [(r.rank, r.term) for r in clinical.top_terms(notes, 2).collect()] == [(1, "yellow"), (2, "zebra")]


def test_top_k_ties_to_lower_token_and_probabilities_sum_to_one(spark):
    logits = spark.createDataFrame([(1, 1, [0.0, 2.0, 2.0, 1.0])], "prompt_id long, mask_no int, logits array<float>")
    vocab = spark.createDataFrame([(0, "a"), (1, " b "), (2, "c"), (3, "d")], "token_id int, token string")
    rows = fillmask.top_k(logits, vocab, 3).orderBy("rank").collect()
    assert [(r.token_id, r.token) for r in rows] == [(1, "b"), (2, "c"), (3, "d")]
    total = sum(r.probability for r in fillmask.softmax_scores(logits).collect())
    assert abs(total - 1.0) < 1e-12


def test_mask_prompts_first_all_and_warning(spark):
    prompts = spark.createDataFrame(
        [(1, "free", "no mask here [mask]", None), (2, "free", "[MASK] and [MASK]", None)],
        "prompt_id long, suite string, text string, true_label string",
    )
    logits = spark.createDataFrame(
        [(2, 1, [1.0, 0.0, 0.5, 0.2]), (2, 2, [0.0, 1.0, 0.5, 0.2])], "prompt_id long, mask_no int, logits array<float>"
    )
    vocab = spark.createDataFrame([(i, t) for i, t in enumerate("wxyz")], "token_id int, token string")
    ranked = fillmask.top_k(logits, vocab, 3)
    assert fillmask.first_mask_predictions(prompts, ranked).count() == 3
    lines = fillmask.all_mask_lines(prompts, ranked).collect()
    assert len(lines) == 7
    assert [r.line for r in lines if r.prompt_id == 1] == [fillmask.NO_MASK_WARNING]


def test_label_match_first_word_substring(spark):
    prompts = spark.createDataFrame(
        [(1, "labelled", "x [MASK]", "Renal failure"), (2, "labelled", "y [MASK]", "Renal failure"),
         (3, "labelled", "no mask", "Sepsis")],
        "prompt_id long, suite string, text string, true_label string",
    )
    first = spark.createDataFrame(
        [(1, "labelled", 1, "adrenal", 0.5), (2, "labelled", 1, "ren", 0.5)],
        "prompt_id long, suite string, rank int, token string, probability double",
    )
    got = {r.prompt_id: (r.prediction, r.match) for r in fillmask.label_match(prompts, first).collect()}
    assert got == {1: ("adrenal", True), 2: ("ren", False), 3: ("unknown", False)}
    acc = fillmask.match_accuracy(fillmask.label_match(prompts, first)).first()
    assert (acc.examples, acc.matches) == (3, 1)


def test_model_logits_per_mask(spark):
    from kestrel.operators import fillmask

    prompts = spark.createDataFrame(
        # Made up prompts for the test.
        [(1, "a [MASK] b [MASK]"), (2, "no mask here [mask]"), (3, None)], "prompt_id bigint, text string"
    )

    def make():
        def predict(texts):
            return [[[float(len(t)), float(i)] for i in range(t.count("[MASK]"))] for t in texts]

        return predict

    rows = sorted((r.prompt_id, r.mask_no, list(r.logits)) for r in fillmask.model_logits(prompts, make).collect())
    assert rows == [(1, 1, [17.0, 0.0]), (1, 2, [17.0, 1.0])]
