"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Vectors are grouped by their nearest pivot.  A summary counts the vectors of
each group by distance from its pivot, in rings.  For a query q and a vector x
at distance d from pivot p, the score q.x lies within |q|d of q.p, so the
summary alone gives a score that a query's k best surely reach, and shows which
groups cannot hold any of them.  Queries are sent to the other groups only.
Groups and their queries are cut into blocks of bounded size, each block is
solved by one matrix product, and the blocks' best are merged.

Components are whole numbers, so scores are exact.  Vectors that are null, empty, hold
nulls, have a null key, or differ in length from most others take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ship_code, workspace, write_and_reload

PIVOTS = 64
RINGS = 16
BLOCK_ROWS = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` best-scoring other vectors of each query: query_id, rank (from 1), ``key`` and score.

    ``vector`` is an array of whole numbers.  ``is_query`` picks the queries
    among the rows.  Ties go to the smaller key; a query is not compared with
    rows of its own key, and exactly repeated queries count once.
    """
    ship_code()
    spark = vectors.sparkSession
    folder = workspace(spark, "top-k")
    usable = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    usable = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("asked"))
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("v") == (length["n"] if length else 0))
    # Pivots spread over distinct vectors, so that a much repeated one is drawn once.
    drawn = usable.select("v").where(F.pmod(F.xxhash64("v"), F.lit(16)) == 0).distinct().orderBy(F.xxhash64("v")).limit(PIVOTS).toArrow()
    pivots = _matrix(drawn.column(0)) if len(drawn) else np.zeros((1, length["n"] if length else 1))

    def place(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                far = np.maximum((x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1), 0)
                cell = far.argmin(1)
                distance = np.sqrt(far[np.arange(len(x)), cell])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)], ["id", "v", "asked", "cell", "distance"])

    placed = usable.mapInArrow(place, "id long, v array<long>, asked boolean, cell int, distance double")
    placed = write_and_reload(placed, f"{folder}/placed")
    widest = placed.groupBy("cell").agg(F.max("distance").alias("radius"))
    # Repeated rows count once for the bound on a query's score, and all for the size of the blocks.
    same = placed.groupBy("id", F.xxhash64("v").alias("mark"), "cell", "distance").agg(F.count("*").alias("rows"))
    ring = F.least(F.floor(F.col("distance") / (F.col("radius") + 1e-9) * RINGS), F.lit(RINGS - 1))
    rings = same.join(F.broadcast(widest), "cell")  # one row per pivot
    rings = rings.groupBy("cell", ring.alias("ring")).agg(F.count("*").alias("n"), F.sum("rows").alias("rows"), F.max("distance").alias("d")).toPandas()
    cells, counts, radii = rings["cell"].to_numpy(int), rings["n"].to_numpy(int), rings["d"].to_numpy(float)
    rows = rings["rows"].to_numpy(int)
    blocks = {int(c): int(-(-rows[cells == c].sum() // BLOCK_ROWS)) for c in np.unique(cells)}

    # With the number of distinct rows of the query's own key, which are no neighbours.
    own = same.groupBy("id").agg(F.count("*").alias("own"))
    queries = placed.where("asked").select("id", "v").distinct().join(own, "id")

    def route(batches):
        """Copies of each query for the groups that may hold one of its k best."""
        for batch in batches:
            if not len(batch):
                continue
            q = _matrix(batch.column(1))
            middle = (q @ pivots.T)[:, cells]
            reach = np.sqrt((q * q).sum(1))[:, None] * radii + 1e-6 * (1 + np.abs(middle))
            low, high = middle - reach, middle + reach
            order = np.argsort(-low, 1)
            needed = k + batch.column(2).to_numpy()
            enough = (np.cumsum(counts[order], 1) >= needed[:, None]).argmax(1)
            sure = np.take_along_axis(low, order, 1)[np.arange(len(q)), enough]
            sure[counts.sum() < needed] = -np.inf
            row, at = np.nonzero(high >= sure[:, None])
            sent = np.unique(np.stack([row, cells[at]], 1), axis=0)
            picked = batch.select([0, 1]).take(pa.array(sent[:, 0]))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(sent[:, 1], pa.int32()), pa.array([blocks[c] for c in sent[:, 1].tolist()], pa.int32())], ["id", "v", "cell", "blocks"])

    parts = -(-queries.count() // BLOCK_ROWS) or 1
    part = F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")
    sent = queries.mapInArrow(route, "id long, v array<long>, cell int, blocks int")
    sent = sent.select("id", "v", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    sizes = F.create_map(*[F.lit(x) for pair in (blocks or {0: 1}).items() for x in pair])
    # The row's own number, not its key, picks the block: a repeated key may be frequent.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.element_at(sizes, F.col("cell"))).cast("int")
    held = placed.select("id", "v", "cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"))
    group = ["cell", "block", "part"]

    def solve(asked: pa.Table, there: pa.Table) -> pa.Table:
        names = ["query_id", "query", "id", "score"]
        out = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(there):
            ids = there.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], _matrix(there.column("v"))[order]
            asked_ids, q = asked.column("id").to_numpy(), _matrix(asked.column("v"))
            for at in range(0, len(q), 256):
                own = asked_ids[at : at + 256]
                score = (q[at : at + 256] @ x.T).astype(np.int64)
                # Score and place in one number: among equal scores the smaller key is larger.
                rank = score * len(ids) + np.arange(len(ids))[::-1]
                rank[own[:, None] == ids] = np.iinfo(np.int64).min + 1  # can still be negated
                top = np.argpartition(-rank, min(k, len(ids)) - 1, 1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(own), 1))
                row = np.repeat(np.arange(len(own)), top.shape[1])
                top = top.ravel()
                kept = own[row] != ids[top]
                row, top = row[kept], top[kept]
                out.append((own[row], at + row, ids[top], score[row, top]))
        query, row, found, score = map(np.concatenate, zip(*out))
        marks = asked.column("mark").to_numpy()[row] if len(row) else row
        return pa.table([pa.array(query), pa.array(marks, pa.int64()), pa.array(found), pa.array(score)], names)

    sent = sent.withColumn("mark", F.xxhash64("v"))
    best = sent.groupBy(group).cogroup(held.groupBy(group)).applyInArrow(solve, "query_id long, query long, id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
