"""Vectorised and native code against plain loops that do the same."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import langid, quality, queries, sharding, words


def test_byte_network_learns_along_its_slopes():
    rng = np.random.default_rng(4)
    network = langid.ByteNetwork(["a", "b", "c"], seed=2)
    network.weights = {name: w.astype(np.float64) for name, w in network.weights.items()}
    x, y = rng.integers(0, 256, (6, langid.WINDOW)).astype(np.uint8), rng.integers(0, 3, 6)

    def loss():
        return -np.log(network._forward(x)[0][np.arange(6), y]).mean()

    for name, slope in network._slopes(x, y).items():
        weights = network.weights[name]
        for flat in np.argsort(-np.abs(slope), axis=None)[:5]:
            at = np.unravel_index(flat, weights.shape)
            middle = weights[at]
            weights[at] = middle + 1e-6
            high = loss()
            weights[at] = middle - 1e-6
            low = loss()
            weights[at] = middle
            assert slope[at] == pytest.approx((high - low) / 2e-6, rel=1e-3, abs=1e-7), (name, at)


def test_flattened_trees_equal_walking_each_tree():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["tea", "Rain", "42", "!?", "stone,"], rng.integers(0, 30))) for _ in range(80)]
    model = quality.BoostedTrees(trees=6).fit(pa.table({"text": texts, "label": [int("42" in t) for t in texts]}))
    data, offsets = words.buffer(pa.array(texts))
    for x, score in zip(quality.statistics(data, offsets), model.score(data, offsets)):
        total = model.start
        for feature, cut, leaf in zip(model.feature, model.cut, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if x[feature[node]] > cut[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_jump_hash_equals_a_plain_loop(spark):
    keys = spark.range(200).withColumnRenamed("id", "key")
    steps = keys.withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(8).cast("long"))))
    drawn = steps.select("key", "b", F.shiftrightunsigned(F.xxhash64("key", "b"), 33).alias("n")).collect()
    random = {(r.key, r.b): (r.n + 1) / 2**31 for r in drawn}

    def shard(key, shards):
        at = following = 0
        while following < shards:
            at = following
            following = math.floor((at + 1) / random[key, at])
        return at

    for shards in (1, 2, 8, 9):
        found = dict(keys.select("key", sharding.jump_hash(F.col("key"), shards)).collect())
        assert found == {key: shard(key, shards) for key in range(200)}


def test_nearest_vectors_round_down_and_leave_out_unusable_ones(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = {i: [float(x) for x in rng.normal(0, 1, 4)] for i in range(130)}
    vectors[7] = vectors[50]
    odd = {3: None, 4: [0.5, None, 0.5, 0.5], 5: [math.nan, 9.0, 9.0, 9.0], 100: [math.inf, 9.0, 9.0, 9.0]}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))

    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if i not in odd}
    want = []
    for query in (0, 50):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    found = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == want
