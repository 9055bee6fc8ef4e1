"""Near-duplicate embeddings: vectors with the same label and a cosine of 0.93 or more are linked.

Equal vectors are one node. The nodes of a label are cut into shards of bounded size, and each shard
gets a navigable small-world graph. Every shard is searched for the neighbours of every other one
of its label, and of itself. A search that returns nothing but links may have missed some, so it is
repeated with a wider beam; a sample of the searches is also compared with a full scan, and the
beam is widened for all until that audit finds nearly every link. All links are verified in double
precision. A search task reports how many links each node has and which nodes belong together, not
the links themselves, so a dense group doesn't flood the output.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.hnsw import Hnsw
from listingmesh.operators.components import connected_components
from listingmesh.session import stage_table

SIMILARITY = 0.93
SHARD_VECTORS = 20_000
FIRST_BEAM = 48
AUDITED = 64
"""Searches per task that are compared with a full scan."""
AUDIT_RECALL = 0.99
_QUERIES = 2_048


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(shard["embedding"].to_numpy())
    graph = Hnsw(_unit(vectors))
    graph.vectors = vectors  # as given; the search makes them unit vectors again
    graph.layers = [(members, links.astype(np.int32)) for members, links in graph.layers]
    packed = pickle.dumps((shard["node"].to_numpy(), shard["copies"].to_numpy(), graph))
    return shard[["label", "dim", "shard"]].iloc[:1].assign(graph=[packed])


def links_of(queries: np.ndarray, vectors: np.ndarray, graph: Hnsw, beam: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs (query, vector) with enough similarity, and the beam that the audit asked for."""

    def exact(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = np.nonzero(queries[rows] @ vectors.T >= SIMILARITY)
        return rows[i], j

    def searched(rows: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if 4 * beam >= len(vectors):
            return exact(rows)
        ids = graph.search(queries[rows], beam)
        near = (ids >= 0) & (np.einsum("nkd,nd->nk", vectors[np.maximum(ids, 0)], queries[rows]) >= SIMILARITY)
        full = near[:, -1]  # the last of the beam is a link too, so more may follow
        i, k = np.nonzero(near & ~full[:, None])
        found = [(rows[i], ids[i, k])]
        for part in np.array_split(rows[full], 1 + full.sum() * beam // 500_000):
            if len(part):
                found.append(searched(part, 4 * beam))
        return tuple(np.concatenate(x) for x in zip(*found))

    sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    expected = set(zip(*(x.tolist() for x in exact(sample))))
    while len(expected & set(zip(*(x.tolist() for x in searched(sample, beam))))) < AUDIT_RECALL * len(expected):
        beam *= 2
    return *searched(np.arange(len(queries)), beam), beam


def _search(pair: pd.DataFrame) -> pd.DataFrame:
    """Links between two shards (or within one): per node their number and the group it falls into."""
    sides = [pickle.loads(pair[c].iat[0]) for c in ("graph_a", "graph_b")]
    same = pair["a"].iat[0] == pair["b"].iat[0]
    nodes = sides[0][0] if same else np.concatenate([sides[0][0], sides[1][0]])
    for _, _, graph in sides:
        graph.exact = _unit(graph.vectors)
        graph.vectors = graph.exact.astype(np.float32)
    count, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    shift = 0 if same else len(sides[0][0])
    directions = [(0, 0, 0, 0)] if same else [(0, 1, 0, shift), (1, 0, shift, 0)]
    beam = FIRST_BEAM
    for own, other, own_shift, other_shift in directions:
        queries, (_, copies, graph) = sides[own][2].exact, sides[other]
        for start in range(0, len(queries), _QUERIES):
            i, j, beam = links_of(queries[start : start + _QUERIES], graph.exact, graph, beam)
            i, j = i + start + own_shift, j + other_shift
            i, j = i[i != j], j[i != j]
            count += np.bincount(i, copies[j - other_shift], len(nodes)).astype(np.int64)
            before = None
            while before is None or (before != group).any():  # smallest reachable position, with shortcuts
                before = group.copy()
                least = np.minimum(group[i], group[j])
                for side in (group[i], group[j]):
                    np.minimum.at(group, side, least)
                group = group[group]
    linked = (count > 0) | (group != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[linked], "links": count[linked], "root": nodes[group[linked]]})


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    n_links counts the other rows with the same label and a cosine of at least 0.93, component_id
    is the smallest vec_id that links reach, the row's own included, and kept marks the row of that
    id. Rows without a label and vectors that are NULL, empty, zero or hold a NULL, NaN or infinite
    component are linked with nothing, nor are vectors of different lengths. Rows that share a
    vec_id are judged by their own vectors. Other columns are ignored.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    nodes = stage_table(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"node": F.monotonically_increasing_id(), "dim": F.size("embedding")}),
        "vectors",
    )
    sizes = stage_table(nodes.groupBy("label", "dim").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards")), "vectors")
    label = embeddings.schema["label"].dataType.simpleString()
    shards = stage_table(
        nodes.join(sizes, ["label", "dim"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
        .groupBy("label", "dim", "shard").applyInPandas(_build, f"label {label}, dim int, shard int, graph binary"),
        "vector_graphs",
    )
    a, b = (shards.select("label", "dim", F.col("shard").alias(x), F.col("graph").alias(f"graph_{x}")) for x in "ab")
    found = stage_table(
        a.join(b, ["label", "dim"]).where("a <= b").groupBy("label", "dim", "a", "b").applyInPandas(_search, "node bigint, links bigint, root bigint"),
        "vector_links",
    )
    groups = connected_components(found, "node", "root").join(nodes.select("node", "first_id"), "node")
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    judged = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        groups.join(lowest, "component").select("node", "component_id"), "node", "left"
    )
    judged = stage_table(judged.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    ), "vectors")
    linked = rows.where(usable).join(judged, ["label", "embedding"]).select("vec_id", "links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
