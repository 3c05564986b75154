"""Connected components of a link table by alternating large-star and small-star steps.

Both steps hang a node's neighbours onto the smallest node known around it,
until every component is one star around its smallest node.  A step's cost is
that of one aggregate and one join over the links; each round's links are
written to the shared folder, so a lost executor costs no earlier round.

Before the first round, each task replaces the links it holds by stars that
connect the same nodes.  This drops redundant links and saves rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_code, workspace, write_and_reload

# Links that a task joins to stars at a time.
CHUNK_LINKS = 1 << 20


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) of every linked node.

    ``links`` has two columns of 64-bit nodes; direction, repeats, nulls and
    links of a node to itself do not matter.
    """
    folder = workspace(links.sparkSession, "components")
    a, b = links.columns
    ship_code()
    edges = links.where(F.col(a) != F.col(b)).select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
    edges = write_and_reload(edges.mapInArrow(_stars, "u long, v long"), f"{folder}/0")
    state, turn = _state(edges), 0
    while True:
        turn += 1
        edges = write_and_reload(_small_star(_large_star(edges)), f"{folder}/{turn}")
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars that connect the same nodes as the links (u, v), chunk by chunk."""
    held, size = [], 0
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += len(batch)
        if size >= CHUNK_LINKS:
            yield _star_batch(np.hstack(held))
            held, size = [], 0
    if size:
        yield _star_batch(np.hstack(held))


def _star_batch(links: np.ndarray) -> pa.RecordBatch:
    nodes, place = np.unique(links, return_inverse=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["u", "v"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
