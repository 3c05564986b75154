"""Reports, lasting histories and supplied models against plain recomputation."""

import os

import duckdb
import numpy as np
import onnxruntime
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from kestrel.functions import text
from kestrel.operators import fillmask, ngrams, requests
from kestrel.plans import clinical, housing, pricing, suggestion
from kestrel.session import read_table
from kestrel.streaming import flags


def test_model_errors_match_numpy(spark, sf001):
    found = {r.model: r for r in housing.evaluate_price_models(spark, sf001).collect()}
    for name, job in (("vehicle", pricing.vehicle_actual_vs_predicted), ("home", housing.home_actual_vs_predicted)):
        rows = job(spark, sf001).toPandas()
        error, actual = (rows.predicted - rows.actual).to_numpy(), rows.actual.to_numpy()
        expected = (len(rows), np.sqrt((error**2).mean()), abs(error).mean(), 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum())
        assert tuple(found[name])[1:] == pytest.approx(expected)


def test_listings_are_valued_by_models_fitted_without_them(spark, sf001):
    found = pricing.mispriced_vehicle_listings(spark, sf001).toPandas().set_index("car_id").sort_index()
    assert (found.deviation**2).mean() == pytest.approx(1)
    long = pricing.vehicle_feature_encoding(spark, sf001).toPandas()
    x = long.pivot(index="car_id", columns="position", values="value").sort_index()
    x = np.column_stack([np.ones(len(x)), x.to_numpy()])
    group = found.index.to_numpy() % 5
    for k in range(5):
        weights = np.linalg.lstsq(x[group != k], found.selling_price.to_numpy()[group != k], rcond=None)[0]
        assert np.allclose(x[group == k] @ weights, found.expected_price.to_numpy()[group == k], atol=1e-6)


def test_monthly_runs_add_each_request_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "runs")
    report = [tuple(r) for r in pricing.monthly_price_scoring_runs(spark, sf0001, out).orderBy("month").collect()]
    total = 0
    for _, requests, failed, added, rows in report:
        total += added
        assert rows == total and failed <= requests
    columns = ["request_id", "predicted_price"]
    history = spark.read.parquet(os.path.join(out, "history")).select(columns)
    recorded = pricing.price_request_history(spark, sf0001).select(columns)
    assert sorted(history.collect()) == sorted(recorded.collect()) and history.count() == total
    again = pricing.monthly_price_scoring_runs(spark, sf0001, out).collect()
    assert sum(r.added for r in again) == 0 and {r.history_rows for r in again} == {total}
    days = pricing.vehicle_price_history_by_day(spark, sf0001)
    assert days.agg(F.sum("predictions")).first()[0] == total


def test_held_out_predictions_equal_single_suggestions(spark, sf0001):
    corpus = read_table(spark, sf0001, "sentences").select("sentence_id", "text")
    followers = ngrams.top_followers(ngrams.ngram_counts(corpus.where("sentence_id % 5 != 0"))).cache()
    tokens = corpus.where("sentence_id % 5 = 0").select("sentence_id", text.tokenize("text").alias("t")).select("sentence_id", "t", F.posexplode("t").alias("at", "next"))
    asked = tokens.select(F.array_join(F.slice("t", 1, F.col("at")), " ").alias("text"), "next")
    first = F.coalesce((F.try_element_at("words", F.lit(1)) == F.col("next")).cast("int"), F.lit(0))
    plain = ngrams.suggest_next_words(asked, followers).agg(F.count("*"), F.sum(first), F.sum(F.array_contains("words", F.col("next")).cast("int"))).first()
    found = suggestion.evaluate_ngram_suggestions(spark, sf0001).agg(F.sum("predictions"), F.sum("top1"), F.sum("top3")).first()
    assert tuple(found) == tuple(plain)


def test_note_conclusions_equal_scoring_one_by_one(spark, sf0001):
    files = dict(duckdb.sql(f"select name, content from '{sf0001}/model_files.parquet'").fetchall())
    encoder, session = Tokenizer.from_buffer(files["masked_words_tokenizer.json"]), onnxruntime.InferenceSession(files["masked_words.onnx"])

    def plainly(prompt):
        ids = np.array([encoder.encode(prompt).ids])
        logits = session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][0, list(ids[0]).index(encoder.token_to_id("[MASK]"))].astype(float)
        p = np.exp(logits - logits.max())
        return p / p.sum()

    prompts = {r.note_id: r.prompt for r in clinical.build_cloze_prompts(spark, sf0001).collect()}
    found = clinical.predict_note_conclusions(spark, sf0001).toPandas().sort_values(["note_id", "rank"])
    assert set(found.note_id) == set(prompts) and len(found) == 5 * len(prompts)
    audited = {r.note_id: r for r in clinical.audit_note_conclusion_bias(spark, sf0001).collect()}
    for note, rows in list(found.groupby("note_id"))[:25]:
        p = plainly(prompts[note])
        assert np.allclose(rows.probability, np.sort(p)[::-1][:5], atol=1e-5) and np.allclose(p[rows.token_id], rows.probability, atol=1e-5)
        each = [plainly(f"The patient is {word}. {prompts[note]}") for word in fillmask.WATCHED_WORDS]
        spread = max(abs(a - b).sum() / 2 for a in each for b in each)
        assert audited[note].spread == pytest.approx(spread, abs=1e-5)


def test_flag_log_holds_each_flag_once_across_restarts(spark, sf0001, tmp_path):
    given = read_table(spark, sf0001, "result_flags").withColumn("flag", F.when(F.col("flag_id") % 2 == 0, ' a, "b"\nc ').otherwise(F.col("flag")))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name in ("mask_prompts", "mask_logits", "wordpieces"):
        read_table(spark, sf0001, name).write.parquet(f"{tables}/{name}.parquet")
    given.where("flag_id % 3 = 0").write.parquet(f"{tables}/result_flags.parquet")
    flags.stream_flag_log(spark, tables, out)
    given.write.mode("append").parquet(f"{tables}/result_flags.parquet")
    log = flags.stream_flag_log(spark, tables, out, files_per_batch=1)
    expected = given.dropDuplicates(["flag_id"])
    assert log.count() == expected.count() == log.select("flag_id").distinct().count()
    columns = ["flag_id", "top_k", "flag", "username", "timestamp"]
    empty = {name: F.nullif(F.col(name), F.lit("")) for name in ("flag", "username")}
    assert log.select(columns).exceptAll(expected.withColumns(empty).withColumnRenamed("flagged_at", "timestamp").select(columns)).count() == 0
    lines = log.where("output is not null and not startswith(output, '⚠')").select("text", "top_k", F.size(F.split("output", "\n")).alias("n")).collect()
    assert lines and all(r.n == r.top_k * r.text.count("[MASK]") for r in lines)
    # A batch whose first attempt was cut off after it was committed is written again.
    flags.append_batch(log.limit(0), f"{out}/log_csv", 99)
    flags.append_batch(log.limit(0), f"{out}/log_csv", 99)
    assert flags.read_log(spark, f"{out}/log_csv").count() == log.count()
    assert flags.read_log(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(
    "price, distance, failed",
    [("1e21", "1e21", []), ("1e-25", "10.5", ["present_price", "kms_driven"]), ("5.590", "2.70e1", []), ("0.001", "0.0", ["present_price"]), ("100e-2", "12e-1", ["kms_driven"])],
)
def test_form_numbers_of_any_size(spark, price, distance, failed):
    row = [(1, "2015", price, distance, "0", "Petrol", "Dealer", "Manual")]
    form = spark.createDataFrame(row, "request_id long, year string, present_price string, kms_driven string, owner string, fuel_type string, seller_type string, transmission string")
    assert requests.vehicle_form_rules(form).first().failed == failed
