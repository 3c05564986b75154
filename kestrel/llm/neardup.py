"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

Steps:

1. Every text gets the fingerprint of its set of five-word shingles and
   universal hash minima.  Texts with equal sets form one class, which takes
   part once, however many copies there are.
2. Minima are hashed in bands; classes that share a band share a bucket.
   The lower the similarity asked for, the more bands there are.
3. A bucket's members are compared with one pivot, not with each other.
   Signatures sort out hopeless pairs, full sets decide the others.
4. Confirmed links give connected components.  Where a bucket still holds
   several components, another member P is its pivot.  Near copies of one text often
   resemble it but not each other, so comparing all of them would be in vain.
   Instead each member is described by its differences from P: the shingles that only
   one of both has.  Similar members that P does not connect must share many of
   these (see :func:`shared_differences`), so they meet in finer buckets, made of
   P and one difference.
5. Finer buckets with several components get a pivot too, and in the end all
   their pairs across components are compared.  So no link between components is
   missed that a bucket of step 2 shows.

Texts without words (null, empty, blank) have no set and are linked with nothing.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from kestrel.llm import words
from kestrel.llm.columns import filtered
from kestrel.llm.components import components
from kestrel.llm.counted import join_counted
from kestrel.session import ship_code, workspace, write_and_reload

SHINGLE_WORDS = 5
PERCENT = 85
BAND_ROWS = 6
# Chance that a pair just similar enough shares no band.
MISSED = 1 / 86_000
# A pair goes on to the comparison of full sets unless its signatures agree this much less than asked.
SIGNATURE_SLACK = 0.17
# Members are sorted by how far they are from a pivot, in units of the distance up to which they are similar to it.
DISTANCES = np.concatenate([[-1], np.arange(1, 30, 0.25)])


class Clusters(NamedTuple):
    """Result of :func:`cluster`."""

    rows: DataFrame  # the documents with _row, _node (class of equal sets; null: no words) and n_shingles
    classes: DataFrame  # node, component, first (struct: no_key, key, row) of each class


def bands_for(percent: int) -> int:
    """Bands needed so that a pair of ``percent`` similarity is missed with a chance of :data:`MISSED` at most."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** BAND_ROWS)))


def hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and terms of the universal hash functions of so many bands."""
    random = np.random.default_rng(20)
    factors, terms = (random.integers(0, 2**63, bands * BAND_ROWS, np.uint64) for _ in range(2))
    return factors * np.uint64(2) + np.uint64(1), terms


def minima(sets: list[np.ndarray], factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over each (non-empty) set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * a + b, starts) for a, b in zip(factors, terms)], 1)


def _describe(data: np.ndarray, offsets: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> list[pa.Array]:
    """Set size, fingerprint, signature and band keys of each row."""
    sets = words.shingle_sets(*words.word_hashes(data, offsets), SHINGLE_WORDS)
    full = [s for s in sets if len(s)]
    nodes, signatures, bands = iter(()), iter(()), iter(())
    if full:
        low = minima(full, factors, terms)
        nodes = iter([int(words.mix(np.array([words.mix(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0]) for s in full])
        signatures = iter([(row >> np.uint64(48)).astype("<u2").tobytes() for row in low])
        salted = low.reshape(len(full), -1, BAND_ROWS) * factors[:BAND_ROWS]
        bands = iter(words.mix(words.mix(salted).sum(2, dtype=np.uint64) + terms[: salted.shape[1]]).view(np.int64))
    pick = lambda values: [next(values) if len(s) else None for s in sets]
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array(pick(nodes), pa.int64()),
        pa.array(pick(signatures), pa.binary()),
        pa.array(pick(bands), pa.list_(pa.int64())),
    ]


def describe(docs: DataFrame, bands: int) -> DataFrame:
    """``docs`` with n_shingles, _node, _signature and _bands (so many)."""
    ship_code()
    docs = docs.drop("n_shingles", "_node", "_signature", "_bands")
    at = docs.columns.index("text")
    added = [StructField("n_shingles", LongType()), StructField("_node", LongType()), StructField("_signature", BinaryType()), StructField("_bands", ArrayType(LongType()))]
    names = [*docs.columns, *(field.name for field in added)]

    def tasks(batches):
        functions = hash_functions(bands)
        for batch in batches:
            for part, data, offsets in words.pieces(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, *_describe(data, offsets, *functions)], names)

    return docs.mapInArrow(tasks, StructType([*docs.schema.fields, *added]))


def cluster(docs: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> Clusters:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union, directly or through others."""
    folder = workspace(docs.sparkSession, "near-duplicates")
    described = describe(docs, bands_for(percent)).withColumn("_row", F.monotonically_increasing_id())
    described.write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    # One row stands for its class.  Rows differ in number, so signature and bands never decide the order.
    head = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("_row").alias("row"), "_signature", "_bands")
    classes = rows.where("_node is not null").groupBy(F.col("_node").alias("node")).agg(F.min(head).alias("head"))
    first = F.struct("head.no_key", "head.key", "head.row").alias("first")
    classes = write_and_reload(classes.select("node", first, "head._signature", "head._bands"), f"{folder}/classes")

    buckets = classes.select("node", F.explode("_bands").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    shared = write_and_reload(buckets.join(pivots.drop("last"), "bucket"), f"{folder}/shared")
    members = classes.select("node", "_signature", F.col("first.row").alias("_row")).join(shared, "node", "left_semi")
    texts = write_and_reload(rows.select("_row", "text").join(members, "_row").drop("_row"), f"{folder}/texts")

    pairs = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    found = components(write_and_reload(confirm(pairs, texts, percent), f"{folder}/links-0"))

    apart = _split_buckets(shared, found).where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    compared = write_and_reload(differences(apart, texts, percent), f"{folder}/differences")
    found = _with_links(found, compared.where("alike").select("a", "b"))
    finer = write_and_reload(finer_buckets(compared, percent, folder), f"{folder}/finer")

    apart = _split_buckets(finer, found).where("label != pivot_label")
    new = write_and_reload(confirm(_ordered(apart, "pivot", "node"), texts, percent), f"{folder}/links-1")
    found = _with_links(found, new)
    apart = _split_buckets(finer, found)
    apart = across(apart)
    new = write_and_reload(confirm(_ordered(apart, "node", "other"), texts, percent), f"{folder}/links-2")
    found = _with_links(found, new)
    classes = classes.drop("_signature", "_bands").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return Clusters(rows.drop("_signature", "_bands"), classes)


def _ordered(rows: DataFrame, one: str, two: str) -> DataFrame:
    return rows.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def across(buckets: DataFrame) -> DataFrame:
    """Pairs (node, other) of different labels that a bucket is meant for: one of each side, or any two of side 0."""
    other = buckets.where("side >= 0").select("bucket", F.col("node").alias("other"), F.col("side").alias("other_side"), F.col("label").alias("other_label"))
    wanted = "label != other_label and (other_side = 1 or node < other)"
    return buckets.where("side <= 0").join(other, "bucket").where(wanted).select("node", "other")


def _with_links(found: DataFrame, new: DataFrame) -> DataFrame:
    """Components after adding the links ``new`` to those ``found``."""
    if new.isEmpty():
        return found
    return components(found.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(new))


def _split_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several components (label), each with its bucket's pivot.

    The pivot is of the component that most members have, so only the few others are left to be compared with it.
    Pivots are drawn in one order for all buckets, so crowded buckets of the same members mostly share theirs.
    """
    label = F.coalesce("component", "node")
    marked = buckets.drop("pivot").join(found, "node", "left").withColumn("label", label).drop("component")
    place = F.struct(F.xxhash64("node").alias("order"), "node")
    parts = marked.groupBy("bucket", "label").agg(F.count("*").alias("members"), F.min(place).alias("first"))
    largest = F.min(F.struct((-F.col("members")).alias("rank"), "first", "label")).alias("chosen")
    pivots = parts.groupBy("bucket").agg(F.count("*").alias("labels"), largest).where("labels > 1")
    return marked.join(pivots.select("bucket", F.col("chosen.first.node").alias("pivot"), F.col("chosen.label").alias("pivot_label")), "bucket")


def differences(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare each pivot ``a`` with a node ``b``: whether they are similar (alike), set sizes, and hashes of the differences."""
    ship_code()
    names = ["a", "b", "alike", "size_a", "size_b", "found"]

    def compare(batches):
        for batch in batches:
            for at in range(len(batch)):
                one = batch.slice(at, 1)
                x, y = (_shingles(one.column(k)) for k in (2, 3))
                # Elements of different pivots are different ones.
                found = words.mix(np.setxor1d(x, y, assume_unique=True) + words.mix(one.column(0).to_numpy().astype(np.uint64)))
                facts = [pa.array([v]) for v in (_similar(x, y, percent), len(x), len(y))]
                yield pa.RecordBatch.from_arrays([*one.columns[:2], *facts, pa.array([found.view(np.int64)], pa.list_(pa.int64()))], names)

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, alike boolean, size_a long, size_b long, found array<long>")


def shared_differences(found: np.ndarray, uses: np.ndarray, size: int, pivot_size: int, percent: int) -> np.ndarray:
    """The keys of :func:`sided_differences`."""
    return sided_differences(found, uses, size, pivot_size, percent)[0]


def sided_differences(found: np.ndarray, uses: np.ndarray, size: int, pivot_size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and this member's side for each, of which two members have one in common if they are similar and the pivot does not connect them.

    Let D be a member's differences from the pivot (``found``), S its set and w = |D| - c|S|,
    with c = (100 - percent) / (100 + percent).  Two members are similar if they share
    at least half of w1 + w2 differences.  That is never more than 0 if both are similar to the
    pivot, which connects them then.  Else, of two sets that share n elements, the
    first |D| - n + 1 elements in any common order have one in common.  The order
    starts with what the fewest members have (``uses``).  As n hangs on the other
    member, there are keys for each range of w that it may have.  Such a key is for
    pairs of one member from each range: that of the lower range has side -1, that
    of the higher one side 1.  Members of one range have a key of their own, with side 0.
    """
    order = np.lexsort((found, uses))
    found, uses = found[order], uses[order]
    c = (100 - percent) / (100 + percent)
    own = len(found) - c * size
    ranges = DISTANCES * c * pivot_size
    mine = max(int(np.searchsorted(ranges, own, side="left")) - 1, 0)
    shared = np.maximum(1, np.ceil((own + ranges) / 2 - 1e-6))
    first = len(found) - shared + 1
    if mine == 0:
        first[0] = 0
    # What no other member has needs no key.
    common = np.flatnonzero(uses > 1)
    at, other = np.nonzero(common[:, None] < first)
    pair = np.minimum(mine, other) * len(ranges) + np.maximum(mine, other) + 1
    return words.mix(found[common[at]] + words.mix(pair.astype(np.uint64))), np.sign(mine - other)


def finer_buckets(compared: DataFrame, percent: int, folder: str) -> DataFrame:
    """``bucket``, ``node`` and ``side`` for the keys (see :func:`sided_differences`) of each node that was compared with a pivot.

    Buckets without a pair to compare are left out.
    """
    elements = compared.select("a", "b", "size_a", "size_b", F.explode("found").alias("element"))
    counts = elements.groupBy("element").agg(F.count("*").alias("uses")).withColumn("n", F.col("uses"))
    counts = write_and_reload(counts.where("uses > 1"), f"{folder}/counts")
    # An element of one member only has no row in the counts.
    common = join_counted(elements, counts, "element").groupBy("a", "b").agg(F.collect_list("element").alias("common"), F.collect_list("n").alias("uses"))
    rows = compared.join(common, ["a", "b"]).select("b", "size_a", "size_b", "found", "common", "uses")

    def tasks(batches):
        for batch in batches:
            for node, size_a, size_b, found, common, uses in zip(*(column.to_pylist() for column in batch.columns)):
                found, common = np.array(found, np.int64), np.array(common, np.int64)
                found.sort()
                number = np.ones(len(found), np.int64)
                number[np.searchsorted(found, common)] = uses
                keys, sides = sided_differences(found.view(np.uint64), number, size_b, size_a, percent)
                columns = [keys.view(np.int64), np.full(len(keys), node, np.int64), sides.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["bucket", "node", "side"])

    keyed = write_and_reload(rows.mapInArrow(tasks, "bucket long, node long, side int").distinct(), f"{folder}/keyed")
    sides = keyed.groupBy("bucket").agg(F.min("side").alias("low"), F.max("side").alias("high"), F.count("*").alias("members"))
    return keyed.join(sides.where("low < high or low = 0 and members > 1").select("bucket"), "bucket")


def _shingles(text: pa.Array) -> np.ndarray:
    return words.shingle_sets(*words.word_hashes(*words.buffer(text)), SHINGLE_WORDS)[0]


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose full shingle sets overlap by ``percent`` or more."""
    ship_code()
    least = percent / 100 - SIGNATURE_SLACK

    def promising(batches):
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(len(batch), -1) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((a == b).mean(1) >= least))

    def alike(batches):
        for batch in batches:
            kept = []
            for at in range(len(batch)):
                one = batch.slice(at, 1)
                kept.append(_similar(_shingles(one.column(2)), _shingles(one.column(3)), percent))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    for column, check in (("_signature", promising), ("text", alike)):
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        pairs = pairs.select("a", "b", f"{column}_a", f"{column}_b").mapInArrow(check, "a long, b long")
    return pairs


def memberships(docs: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id (smallest key of its group) and kept (it is that one)."""
    rows, classes = cluster(docs.select(key, "text"), key, percent)
    least = classes.groupBy("component").agg(F.min("first.key").alias("component_id"))
    of_node = classes.select("node", "component").join(least, "component").select(F.col("node").alias("_node"), "component_id")
    out = rows.select(key, "n_shingles", "_node").join(of_node, "_node", "left")
    out = out.withColumn("component_id", F.when(F.col("_node").isNull(), F.col(key)).otherwise(F.col("component_id")))
    return out.select(key, "n_shingles", "component_id", F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))


def deduplicate(docs: DataFrame, key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, that of smallest ``key``; documents without words all stay."""

    def choose(docs: DataFrame) -> DataFrame:
        rows, classes = cluster(docs, key, percent)
        chosen = classes.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
        alone = rows.where("_node is null").select("_row")
        return rows.join(chosen.union(alone), "_row", "left_semi")

    return filtered(docs, [key, "text"], choose)
