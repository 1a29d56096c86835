"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Vectors are dealt over shards of bounded size. Within a shard, each vector
becomes a node with at most DEGREE edges. A greedy search from a few fixed
starts proposes a node's neighbours; *robust pruning* then keeps the closest
and drops every candidate that a kept neighbour is clearly closer to, so edges
point in different directions and a search takes long steps first. A query
walks each shard's graph with a beam of its best nodes, and the best of all
shards win, ranked by exact inner products.

Largest inner product means nearest only among vectors of one length, so for
building the graph every vector gets one more coordinate that makes them
equally long. Searches go over many points at once, as matrix operations.
Equal vectors of a shard share one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.session import ship_library

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
# How much closer a kept neighbour must be before it makes a candidate's edge superfluous.
RELAXATION = 1.2
STARTS = 16
_BATCH = 512
_EXPAND = 4  # nodes that one step of a search looks around


def beam_search(vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                width: int) -> np.ndarray:
    """For each query, up to ``width`` nodes of the largest inner product found, best first; -1 fills up."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, -1] = True  # where missing edges (-1) point
    beam = np.full((len(queries), width), -1, dtype=np.int32)
    near = np.full((len(queries), width), -np.inf, dtype=np.float32)
    done = np.ones((len(queries), width), dtype=bool)
    found = np.broadcast_to(starts.astype(np.int32), (len(queries), len(starts)))
    active = rows[:, 0]
    while len(active):
        at = active[:, None]
        fresh = ~seen[at, found]
        seen[at, found] = True
        # A node reached twice in one step counts once.
        order = np.argsort(found, axis=1, kind="stable")
        ordered = np.take_along_axis(found, order, axis=1)
        repeated = np.zeros_like(fresh)
        np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
        fresh &= ~repeated
        scores = np.matmul(vectors[found], queries[active][:, :, None])[:, :, 0]
        scores[~fresh] = -np.inf
        all_near = np.concatenate([near[active], scores], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(all_near, best, axis=1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], found], axis=1), best, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), best, axis=1)
        active = active[~done[active].all(axis=1)]
        if not len(active):
            break
        ahead = np.argsort(done[active], axis=1, kind="stable")[:, :_EXPAND]
        nodes = np.where(np.take_along_axis(done[active], ahead, axis=1), -1,
                         np.take_along_axis(beam[active], ahead, axis=1))
        done[active[:, None], ahead] = True
        found = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(active), -1)
    return np.where(np.isfinite(near), beam, -1)


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE,
                 relaxation: float = RELAXATION) -> np.ndarray:
    """For each node, up to ``degree`` of its candidates (-1: none) that are near and lie in different directions."""
    valid = (candidates >= 0) & (candidates != nodes[:, None])
    gaps = ((points[candidates] - points[nodes][:, None, :]) ** 2).sum(axis=2)
    gaps[~valid] = np.inf
    order = np.argsort(gaps, axis=1, kind="stable")[:, :3 * degree]
    gaps = np.take_along_axis(gaps, order, axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    places = points[candidates]
    lengths = (places ** 2).sum(axis=2)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * np.matmul(places, places.transpose(0, 2, 1))
    alive = np.isfinite(gaps)
    kept = np.full((len(nodes), degree), -1, dtype=np.int32)
    rows = np.arange(len(nodes))
    for i in range(degree):
        first = alive.argmax(axis=1)
        any_left = alive[rows, first]
        if not any_left.any():
            break
        kept[any_left, i] = candidates[rows, first][any_left]
        alive &= relaxation ** 2 * between[rows, first] > gaps
        alive[rows, first] = False
    return kept


def _search_starts(vectors: np.ndarray) -> np.ndarray:
    """The node nearest to the mean and a few others, spread over the shard."""
    middle = int(np.argmax(vectors @ vectors.mean(axis=0)))
    others = np.random.default_rng(5).permutation(len(vectors))[:STARTS - 1]
    return np.unique(np.concatenate([[middle], others]))


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Edges of each node, (n, DEGREE) node numbers with -1 for none."""
    n = len(vectors)
    lengths = (vectors.astype(np.float64) ** 2).sum(axis=1)
    points = np.concatenate([vectors, np.sqrt(lengths.max(initial=0.0) - lengths)[:, None]], axis=1).astype(np.float32)
    random = np.random.default_rng(17)
    graph = np.full((n, DEGREE), -1, dtype=np.int32)
    graph[:, :8] = random.integers(0, n, (n, 8))
    starts = _search_starts(vectors)
    for nodes in np.array_split(random.permutation(n), -(-n // _BATCH)):
        proposed = beam_search(points, graph, starts, points[nodes], BUILD_BEAM)
        graph[nodes] = robust_prune(points, nodes, np.concatenate([proposed, graph[nodes]], axis=1))
        # The chosen neighbours get an edge back; where they have no room, they are pruned again.
        sources = np.repeat(nodes, DEGREE)
        targets = graph[nodes].ravel()
        linked = targets >= 0
        order = np.argsort(targets[linked], kind="stable")
        targets, sources = targets[linked][order], sources[linked][order]
        unique, first, counts = np.unique(targets, return_index=True, return_counts=True)
        place = np.arange(len(targets)) - np.repeat(first, counts)
        incoming = np.full((len(unique), int(counts.max(initial=0))), -1, dtype=np.int32)
        incoming[np.repeat(np.arange(len(unique)), counts), place] = sources
        incoming[(incoming[:, :, None] == graph[unique][:, None, :]).any(axis=2)] = -1
        merged = np.concatenate([graph[unique], incoming], axis=1)
        merged = np.take_along_axis(merged, np.argsort(merged < 0, axis=1, kind="stable"), axis=1)
        full = (merged >= 0).sum(axis=1) > DEGREE
        graph[unique[~full]] = merged[~full, :DEGREE]
        crowded = np.flatnonzero(full)
        for part in np.array_split(crowded, -(-len(crowded) // _BATCH) or 1):
            graph[unique[part]] = robust_prune(points, unique[part], merged[part])
    return graph


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: not null or zero, without null or non-finite parts."""
    parts = F.col("embedding")
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", parts.cast("array<double>").alias("embedding")).filter(
        F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def _packed(rows: DataFrame, block: str) -> DataFrame:
    """One row per block: (block, ids, vectors), both as bytes."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        return pd.DataFrame({block: [part[block].iloc[0]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(part["embedding"].to_numpy()).astype(np.float64).tobytes()]})

    return rows.groupBy(block).applyInPandas(pack, f"{block} long, ids binary, vectors binary")


def build_index(vectors: DataFrame) -> DataFrame:
    """(shard, ids, vectors, graph, nodes): a row per shard of ``vectors`` (vec_id, embedding), all rows included.

    Vectors must have one dimension; unusable ones (see ``nearest``) are left out.
    """
    ship_library(vectors.sparkSession)
    usable = _usable(vectors)
    shards = -(-max(1, usable.count()) // SHARD_ROWS)
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            graphs, nodes = [], []
            for ids, data in zip(batch["ids"], batch["vectors"]):
                held = np.frombuffer(data).reshape(len(ids) // 8, -1)
                unique, node = np.unique(held, axis=0, return_inverse=True)
                graphs.append(build_graph(unique.astype(np.float32)).tobytes())
                nodes.append(node.astype(np.int32).tobytes())
            yield batch.assign(graph=graphs, nodes=nodes)

    return stored(_packed(dealt, "shard").repartition(shards, "shard").mapInPandas(
        link, "shard long, ids binary, vectors binary, graph binary, nodes binary"), "vector-index")


def _search_shard(ids: np.ndarray, held: np.ndarray, graph: np.ndarray, node: np.ndarray, query_ids: np.ndarray,
                  queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of one shard for each query, by exact inner product."""
    by_node = np.argsort(node, kind="stable")  # ids ascend within a node
    counts = np.bincount(node)
    first = np.concatenate([[0], np.cumsum(counts)])
    unique = held[by_node[first[:-1]]].astype(np.float32)
    starts = _search_starts(unique)
    out: list[np.ndarray] = []
    for part in np.array_split(np.arange(len(queries)), -(-len(queries) // _BATCH)):
        found = beam_search(unique, graph, starts, queries[part].astype(np.float32), max(SEARCH_BEAM, 2 * k))
        for q, reached in zip(part, found):
            reached = reached[reached >= 0]
            # Of equal vectors, the k + 1 smallest ids are enough: the query's own may be one of them.
            rows = np.concatenate([by_node[first[x]:min(first[x + 1], first[x] + k + 1)] for x in reached])
            rows = rows[ids[rows] != query_ids[q]]
            scores = (held[rows] * queries[q]).sum(axis=1)
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append(np.rec.fromarrays([np.full(len(best), query_ids[q]), ids[rows][best], scores[best]],
                                         names="query_id,vec_id,score"))
    return pd.DataFrame(np.concatenate(out)) if out else pd.DataFrame(
        {"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query (vec_id, embedding), the k nearest vectors of the index.

    score is the inner product in double precision; ties go to the smaller
    vec_id, and the vector with the query's own id is left out. Queries that
    are null, zero or hold null or non-finite parts have no rows.
    """
    usable = _usable(queries)
    blocks = -(-max(1, usable.count()) // QUERY_BLOCK_ROWS)
    asked = _packed(usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block").select(
        "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    tasks = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(
        asked, "block").repartition("shard", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], dtype=np.int64)
                query_ids = np.frombuffer(row["query_ids"], dtype=np.int64)
                found = _search_shard(
                    ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1),
                    np.frombuffer(row["graph"], dtype=np.int32).reshape(-1, DEGREE),
                    np.frombuffer(row["nodes"], dtype=np.int32), query_ids,
                    np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    ranked = tasks.mapInArrow(search, "query_id long, vec_id long, score double").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
