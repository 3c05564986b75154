"""Operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import bpe, chat, decontaminate, langid, learn, neardup, quality, queries, sharding, topk, toxicity, warc, words
from kestrel.llm.components import components

DOCS = "doc_id long, text string, lang string, score string"


def shingles(text):
    found = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def near_copies(rng, base, most):
    """A made-up text with up to ``most`` words changed, a few of them in the same way each time, or with its end cut off."""
    copy = base[:]
    for _ in range(rng.randrange(most + 1)):
        at = rng.randrange(len(base))
        copy[at] = f"w{at}" if rng.random() < 0.3 else f"x{rng.random()}"
    return copy[: len(copy) - rng.choice([0, 0, 0, 10, 30])]


def test_differences_find_every_similar_pair():
    rng = random.Random(7)
    base = [f"b{i}" for i in range(150)]
    texts = [near_copies(rng, base, 6) for _ in range(250)]
    sets = words.shingle_sets(*words.word_hashes(*words.buffer(pa.array([" ".join(t) for t in texts]))), 5)
    for percent in (80, 85):
        for pivot in sets[:3]:
            near = [neardup._similar(pivot, s, percent) for s in sets]
            apart = [np.setxor1d(pivot, s) for s in sets]
            uses = dict(zip(*np.unique(np.concatenate(apart), return_counts=True)))
            keys = [set(neardup.shared_differences(d, np.array([uses[x] for x in d.tolist()], int), len(s), len(pivot), percent).tolist()) for d, s in zip(apart, sets)]
            for i, j in ((i, j) for i in range(len(sets)) for j in range(i)):
                if not (near[i] and near[j]) and neardup._similar(sets[i], sets[j], percent):
                    assert keys[i] & keys[j] or not len(apart[i]) or not len(apart[j])


def test_similar_pairs_share_a_key_from_its_two_sides():
    rng = random.Random(9)
    base = [f"b{i}" for i in range(150)]
    texts = [near_copies(rng, base, 6) for _ in range(150)]
    sets = words.shingle_sets(*words.word_hashes(*words.buffer(pa.array([" ".join(t) for t in texts]))), 5)
    pivot = sets[0]
    near = [neardup._similar(pivot, s, 85) for s in sets]
    apart = [np.setxor1d(pivot, s) for s in sets]
    uses = dict(zip(*np.unique(np.concatenate(apart), return_counts=True)))
    found = [neardup.sided_differences(d, np.array([uses[x] for x in d.tolist()], int), len(s), len(pivot), 85) for d, s in zip(apart, sets)]
    keys = [set(zip(k.tolist(), side.tolist())) for k, side in found]
    met = 0
    for i, j in ((i, j) for i in range(len(sets)) for j in range(i)):
        if not (near[i] and near[j]) and neardup._similar(sets[i], sets[j], 85) and len(apart[i]) and len(apart[j]):
            assert any((key, -side) in keys[j] for key, side in keys[i])
            met += 1
    assert met


def test_buckets_pair_only_members_of_different_sides(spark):
    rows = [(1, n, -1, n) for n in range(5)] + [(1, 9, 1, 9), (1, 8, 1, 0)] + [(2, n, 0, n // 2) for n in range(3)]
    pairs = neardup.across(spark.createDataFrame(rows, "bucket long, node long, side int, label long")).collect()
    expected = [(n, 9) for n in range(5)] + [(n, 8) for n in range(1, 5)] + [(0, 2), (1, 2)]
    assert sorted(map(tuple, pairs)) == sorted(expected)


def test_shipped_functions_stay_small_after_a_fit():
    from pyspark import cloudpickle

    words.word_hashes(np.frombuffer(b"one two", np.uint8), np.array([0, 7]))
    neardup.ship_code()
    assert len(words._powers) and len(cloudpickle.dumps(words.word_hashes)) < 100_000


def test_many_near_copies_equal_brute_force(spark):
    rng = random.Random(8)
    base = [f"b{i}" for i in range(150)]
    texts = [" ".join(near_copies(rng, base, 5)) for _ in range(300)]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    got = {r.doc_id: r.component_id for r in neardup.memberships(spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    assert [got[i] for i in range(len(texts))] == smallest_reachable(len(texts), links)


def smallest_reachable(n, links):
    label = list(range(n))
    while True:
        new = label[:]
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def varied_texts(seed=1):
    """Made-up documents: groups of copies with a few changed words, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    texts = [None, "", " \t\n", "one two", "ONE  two", "one"]
    for size in (1, 2, 5, 30):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = base[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = word()
            texts.append(" ".join(copy))
    return texts + texts[-3:] + ["long " * 300_000]


def test_near_duplicates_equal_brute_force(spark):
    texts = varied_texts()
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = smallest_reachable(len(texts), links)
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in neardup.memberships(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    left = neardup.deduplicate(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected))


def test_pipeline_drops_copies_from_four_fifths_similarity(spark):
    base = [f"w{k}" for k in range(104)]  # 100 shingles
    near, far = base[:-10] + [f"x{k}" for k in range(10)], base[:-13] + [f"y{k}" for k in range(13)]  # 90 and 87 shared: 0.82 and 0.77
    docs = spark.createDataFrame([(k, " ".join(t), None, None) for k, t in enumerate((base, near, far))], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [0, 2]


def test_fewer_than_one_pair_in_80000_shares_no_band():
    assert neardup.bands_for(85) == 24
    for percent in (50, 80, 85, 99, 100):
        assert (1 - (percent / 100) ** neardup.BAND_ROWS) ** neardup.bands_for(percent) < 1 / 80_000


def test_one_of_repeated_rows_stays(spark):
    rows = [(7, "a b c d e f", None, None)] * 3 + [(None, "a b c d e f", None, None), (None, None, None, None)]
    left = neardup.deduplicate(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (7, "a b c d e f")]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 160)]}


def test_tokens_equal_the_reference_encoder(spark):
    ranks = queries.ranks()
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "Don't stop  now \n\n x", "naïve 日本 😀😀 12345", "a" * 5000, "<|endoftext|>", *varied_texts()[6:12]]
    rows = bpe.token_digests(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoder.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(n))
    items = [(k, text(rng.randrange(10, 60))) for k in range(30)] + [(90, None), (91, "")]
    docs = [(k, f"{text(k * 13)} {items[k][1].upper()} {text(50)}", None, "s") for k in range(30)]
    docs += [(100, None, None, None), (101, "", None, None), (102, text(500), None, None)]
    docs += [(103, " ".join(items[3][1].split()[: len(items[3][1].split()) // 2]), None, None)]
    marked = decontaminate.mark(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.leaks for r in marked.collect()} == {d[0]: [d[0]] if d[0] < 30 else [] for d in docs}


def test_block_max_search_equals_scoring_all_items():
    rng = random.Random(5)
    items = [(k, " ".join(rng.choice("ab") for _ in range(12)), None) for k in range(400)]
    index = decontaminate.ItemIndex(items)
    for _ in range(30):
        terms = sorted(rng.sample(range(len(index.terms)), min(12, len(index.terms))))
        total = np.zeros(len(items))
        for t in terms:
            total[index.postings[t][0]] += index.postings[t][1]
        assert {k for k, _ in index.search(terms)} == set(np.flatnonzero(total >= index.threshold))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [*rng.integers(-50, 50, (400, 6)).tolist(), *[[9] * 6] * 60]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1050, []), (None, [1] * 6), (1100, [None] * 6)]
    got = topk.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).collect()
    x = np.array(vectors)
    expected = set()
    for q in range(0, len(x), 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(len(x)) if i != q)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_k_of_a_much_repeated_query(spark):
    x = np.random.default_rng(1).integers(-50, 50, (400, 6))
    x[0] = 90
    rows = [*enumerate(x.tolist()), *[(0, [90] * 6)] * 20, *[(0, [90 + i] * 6) for i in range(10)]]
    got = topk.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.expr("vec_id = 0 and vector[0] = 90")).collect()
    best = sorted((-int(x[0] @ x[i]), i) for i in range(1, 400))[:5]
    assert sorted(map(tuple, got)) == [(0, k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_top_k_of_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    few = topk.nearest(spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], schema), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in few] == [(0, 1, 1, 11)]
    assert topk.nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    big = "ü" * 600
    pages = [(1, "http://a/", big), (2, "http://b/\r\nX: y", big), (3, None, None), (4, "u", "small"), (5, "u", "small"), (2, "u", "x" * 1000)]
    folder = str(tmp_path / "archive")
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert sorted((r.key, bytes(r.payload)) for r in warc.records(spark, folder).collect()) == sorted((k, (h or "").encode()) for k, _, h in pages)
    assert all(r.header.endswith("\r\n\r\n") and "\nX:" not in r.header for r in warc.records(spark, folder).collect())
    found = sorted((r.key, r.payload_bytes, r.record_type, r.refers_to) for r in warc.summary(spark, folder).collect())
    assert found[0] == (1, 1200, "revisit", "2")
    assert [r[2] for r in found[1:]] == ["response"] * 5
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_records_of_a_popular_payload_are_rebuilt_in_parts(spark, tmp_path):
    pages = spark.range(950).selectExpr("id as page_id", "'u' as url", "if(id < 900, repeat('x', 2000), 'own ' || id) as html", "timestamp'2020-05-06 07:08:09' as seen")
    folder = str(tmp_path / "archive")
    warc.write(pages, folder, date="seen")
    sizes = spark.read.parquet(f"{folder}/headers").groupBy("digest", "part").count().toPandas()
    assert len(sizes) == 50 + 9 and sizes["count"].max() < 2 * warc.PART_RECORDS
    rows = warc.records(spark, folder)
    assert rows.count() == 950 and rows.where(F.contains("header", F.lit("\r\nWARC-Date: 2020-05-06T07:08:09Z\r\n"))).count() == 950
    assert warc.summary(spark, folder).where("record_type = 'revisit' and refers_to = '899'").count() == 899


def test_shards_keep_keys_in_place_and_number_rows(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 7 = 0, null, repeat('é', int(id % 50))) as text")
    docs = docs.union(spark.createDataFrame([(5, "same")] * 500 + [(None, None)], "doc_id long, text string"))
    written = sharding.write(docs, 8, f"{tmp_path}/shards")
    rows = sharding.manifest(written, 8).toPandas()
    assert len(rows) == 3501
    for shard, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    moved = rows[rows.grown_shard != rows["shard"]]
    assert set(moved.grown_shard) == {8} and 0.06 < len(moved) / len(rows) < 0.2
    counts = rows.drop_duplicates("doc_id")["shard"].value_counts()
    assert set(counts.index) == set(range(8)) and counts.min() > 280
    assert rows[rows.doc_id == 49].iloc[0][["size", "text_crc32"]].tolist() == [1, 0]
    assert rows[rows.doc_id == 3].iloc[0]["text_crc32"] == zlib.crc32("ééé".encode())
    assert sorted(p.name for p in (tmp_path / "shards").glob("*=*")) == [f"{sharding.SHARD}={k}" for k in range(8)]


def test_shards_hold_the_whole_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k % 50, f"text {k}", "en", None) for k in range(90)] + [(None, None, None, "own")], DOCS)
    written = sharding.write(docs, 4, f"{tmp_path}/shards")
    assert written.columns == [*docs.columns, sharding.SHARD]
    back = written.drop(sharding.SHARD)
    assert back.exceptAll(docs).count() == docs.exceptAll(back).count() == 0
    assert written.where(F.col(sharding.SHARD) != sharding.jump_hash(F.col("doc_id"), 4)).count() == 0
    assert sharding.manifest(sharding.write(docs.limit(0), 4, f"{tmp_path}/none"), 4).count() == 0


# Made-up turns; some hold the template's own control strings.
TURNS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> <\\\\| <|"), (1, 2, "assistant", None),
    (2, 0, None, ""), (2, 1, "a\nb\\n", "x\n"), (None, None, "assistant", "é😀"),
]


@pytest.mark.parametrize("chars", [1, 7, 30, 8192])
def test_chat_turns_come_back_exactly(spark, monkeypatch, chars):
    monkeypatch.setattr(chat, "PIECE_CHARS", chars)
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    pieces = chat.join_turns(turns)
    assert pieces.where(F.length("formatted") > chars).count() == 0
    got = {r.conv_id: r for r in chat.read_back(pieces).collect()}
    assert chat.read_back(chat.join_turns(turns.limit(0))).count() == 0
    for conversation in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conversation]
        trained = "".join(t for r, t in own if r == "assistant")
        row = got[conversation]
        assert (row.n_turns, row.loss_chars) == (len(own), len(trained))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_turns_are_found_by_their_marks_alone(spark):
    # Made-up text of two turns in one piece; the table has no other sign of where a turn starts.
    text = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    pieces = spark.createDataFrame([(1, 0, text, [text.index("yes"), text.index("yes") + 3])], "conv_id long, piece long, formatted string, trained array<int>")
    row = chat.read_back(pieces).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 3, hashlib.sha256(b"yes").hexdigest())


def test_attachments_become_ordered_placeholders():
    parts = [{"type": "text", "text": "see <|image|>"}, {"type": "image", "uri": "a.png", "width": 57, "height": 28}, {"type": "audio", "uri": "b.wav", "seconds": 2}, {"type": "document", "uri": "c.pdf", "pages": 2}]
    turn = chat.format_turn("user", parts)
    assert turn["formatted"] == "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|document|><|im_end|>\n"
    assert (turn["attachments"], turn["attachment_tokens"]) == (["a.png", "b.wav", "c.pdf"], 3 + 50 + 2048)


@pytest.mark.parametrize("job, target, least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.9)])
def test_held_out_scores_match_labels(spark, job, target, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = job(spark, tables)
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows[target]).mean() > least
    assert rows[rows[target] == 1].predicted.mean() > 0.7


def test_held_out_languages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").where("text is not null").select("doc_id", "lang")
    rows = queries.document_languages(spark, tables).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.95


def test_classifiers_take_odd_texts_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "own"), (2, "", None, None), (3, "12 !?", None, None), (4, "word " * 400_000, None, None)], DOCS)
    nothing = pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())})
    for model in (toxicity.SparseLogit().fit(nothing), quality.BoostedTrees().fit(nothing)):
        rows = toxicity.score(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in langid.identify(docs, None).collect()} == {"und"}
    network = langid.train(pa.table({"text": ["ab cd", "xy zz"], "label": ["a", "b"]}))
    found = {r.doc_id: r for r in langid.identify(docs, network).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred in "ab"


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(1, 1), (2, 1), (3, 1)]])
def test_pipeline_keeps_documents_when_nothing_was_learned(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "some words", None, "own"), (2, "12 !?", None, None), (3, None, None, None), (4, "é", None, None)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, 4}
    assert corpus_pipeline.not_toxic(spark, docs, str(tmp_path)).count() == 4


def test_every_label_is_in_the_sample_and_copies_count_once(spark):
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, 'copy', concat('text ', id)) as text", "if(id % 10000 = 1, 'rare', if(id % 3 = 2, 'b', 'a')) as lang")
    table, shares = learn.sample(docs, learn.usable(docs, F.col("lang").alias("label")))
    rows = table.to_pandas()
    assert not rows.duplicated().any() and 5500 < len(rows) < 6500
    found = rows.label.value_counts()
    assert found["rare"] == docs.where("lang = 'rare'").select("text").distinct().count() and abs(found["a"] - found["b"]) < 500
    assert shares["rare"] == 1 and 0.2 < shares["b"] < 0.4
    few = docs.limit(3000)
    assert learn.sample(few, learn.usable(few, F.col("lang").alias("label"))).table.num_rows == few.distinct().count()


def test_rare_toxic_texts_are_learned_with_their_true_share(spark):
    # Made-up texts; 1 in 1,000 holds the word that is labelled toxic.
    docs = spark.range(40_000).selectExpr("id as doc_id", "concat('w', id % 97, ' v', id, if(id % 1000 = 0, ' nasty', ' nice')) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 1000 = 0) as toxic")
    model = queries.toxicity_model(docs, labels)
    scores = model.score(*words.buffer(pa.array(["w1 nasty", "w1 nice", ""])))
    assert scores[0] > queries.TOXIC_FROM > max(scores[1], scores[2])
    table, shares = learn.sample(docs, learn.labelled(docs, labels.where(learn.fold("doc_id", 4) != 2), "toxic"))
    assert shares[1] == 1 and shares[0] < 0.25
    assert model.intercept == pytest.approx(toxicity.SparseLogit().fit(table).intercept + np.log(shares[0]))


def test_word_hashes_do_not_depend_on_neighbouring_rows():
    texts = ["One two", "", " two", "TWO\tone two "]
    data, offsets = words.buffer(pa.array(texts))
    found, at = words.word_hashes(data, offsets)
    one, two = found[0], found[1]
    assert found.tolist() == [one, two, two, two, one, two] and at.tolist() == [0, 2, 2, 3, 6]


def test_language_windows_are_cut_a_few_at_a_time():
    rng = np.random.default_rng(1)
    data = rng.integers(1, 256, 5000, np.uint8)
    offsets = np.array([0, 0, 3, 128, 129, 4000, 5000, 5000])
    network = langid.ByteNetwork(["a", "b", "c"])
    whole = network.probabilities(data, offsets)
    assert np.allclose(network.probabilities(data, offsets, step=7), whole, atol=1e-6)
    for row, (at, end) in enumerate(zip(offsets, offsets[1:])):
        text = data[at:end].tobytes()
        parts = [text[i : i + langid.WINDOW] for i in range(0, max(len(text), 1), langid.WINDOW)]
        padded = np.array([list(part.ljust(langid.WINDOW, b"\0")) for part in parts], np.uint8)
        assert np.allclose(network._forward(padded)[0].mean(0), whole[row], atol=1e-6)
