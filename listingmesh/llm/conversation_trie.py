"""The tree of shared beginnings of conversations: what a prefix cache can save.

A node is a distinct sequence of first turns. Conversations are cut into shards of whole
conversations. A shard numbers its own prefixes with a perfect hash and adds up subtrees in flat
arrays, from the deepest turns to the root. Every node's own value is counted in one shard only, that
of the node's smallest conversation, which passes through all nodes above it. So the shards' sums
add up to the subtree's, and a beginning shared by most conversations costs each shard one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.perfect_hash import SlotTable
from listingmesh.session import stage_table

ROWS_PER_SHARD = 20_000
IDS_PER_CHUNK = 4_096
_CODE = ["code_a", "code_b"]
_PATHS = "conv_id bigint, depth bigint, code_a bigint, code_b bigint, parent_a bigint, parent_b bigint, n_words bigint, is_end boolean"
_SUMS = "code_a bigint, code_b bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_ROOT = (0, 0)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every prefix of every conversation, from turns in order. A prefix's code digests all of its turns.

    Rows without a digest only say that the conversation exists.
    """
    names = [field.split()[0] for field in _PATHS.split(", ")]
    rows: list[list] = []
    conversation, depth, code = None, 0, _ROOT

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    for batch in batches:
        for conv_id, digest, n_words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "n_words"))):
            if conv_id != conversation:
                if rows:
                    rows[-1][-1] = True
                conversation, depth, code = conv_id, 0, _ROOT
                rows.append([conv_id, 0, *_ROOT, *_ROOT, 0, False])
            if digest is None:
                continue
            parent, depth = code, depth + 1
            joined = hashlib.blake2b(np.array(parent, np.int64).tobytes() + digest, digest_size=16).digest()
            code = tuple(np.frombuffer(joined, np.int64).tolist())
            rows.append([conv_id, depth, *code, *parent, n_words, False])
        if len(rows) > 1:
            yield table(rows[:-1])
            rows = rows[-1:]
    if rows:
        rows[-1][-1] = True
        yield table(rows)


def _paths(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digested = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("n_words"),
    )
    named = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
    in_order = digested.unionByName(named, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return in_order.select("conv_id", "digest", "n_words").mapInArrow(_follow, _PATHS)


def _keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in _CODE]).astype(np.int64).view(np.uint64)


def _subtree_sums(paths: pa.Table, nodes: pa.Table) -> pa.Table:
    """One shard's share in the sums of each subtree. ``nodes`` are those whose smallest conversation is in the shard."""
    keys, depth = _keys(paths), paths["depth"].to_numpy()
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    first = order[new]
    table = SlotTable(keys[first])
    slots = table.slots(keys[first])
    parents = np.column_stack([paths[name].to_numpy()[first] for name in ("parent_a", "parent_b")]).view(np.uint64)
    parent, depths = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
    parent[slots], depths[slots] = table.slots(parents), depth[first]

    children, leaves, saved = np.zeros((3, len(first)), np.int64)
    own, n_convs = table.slots(_keys(nodes)), nodes["n_convs"].to_numpy()
    saved[own] = (n_convs - 1) * nodes["n_words"].to_numpy()
    leaves[own] = n_convs == nodes["n_ends"].to_numpy()
    below = own[depths[own] > 0]
    np.add.at(children, parent[below], 1)
    deepest = np.argsort(-depths, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depths[deepest])) + 1)[:-1]:
        np.add.at(saved, parent[level], saved[level])
        np.add.at(leaves, parent[level], leaves[level])

    some = (children > 0) | (leaves > 0) | (saved > 0)
    columns = [*table.keys.view(np.int64)[some].T, children[some], leaves[some], saved[some]]
    return pa.table([pa.array(np.ascontiguousarray(column)) for column in columns], [field.split()[0] for field in _SUMS.split(", ")])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations from their chunks in order, without holding them together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in (*_CODE, "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*_CODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, digest.hexdigest())], [*_CODE, "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    chunks = paths.where("is_end").groupBy(*_CODE, F.floor(F.col("conv_id") / F.lit(IDS_PER_CHUNK)).alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )
    in_order = chunks.repartition(*_CODE).sortWithinPartitions(*_CODE, "chunk").select(*_CODE, "ids")
    return in_order.mapInArrow(_hash_ends, "code_a bigint, code_b bigint, ends_sha256 string")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix: its smallest conversation and that of the prefix above it."""
    nodes = stage_table(
        paths.groupBy(*_CODE).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_a").alias("parent_a"),
            F.min("parent_b").alias("parent_b"), F.max("n_words").alias("n_words"),
            F.count(F.lit(1)).alias("n_convs"), F.count_if("is_end").alias("n_ends"),
        ),
        "trie_nodes",
    )
    smallest = nodes.agg(F.min("conv_id")).first()[0]
    owners = nodes.select(F.col("code_a").alias("parent_a"), F.col("code_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest).cast("bigint")))
    return top.unionByName(nodes.where("depth > 1").join(owners, ["parent_a", "parent_b"]))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` holds conv_id, turn, role and text; ``conv_ids`` (conv_id) may name further conversations, which
    have no turns. Columns: conv_id, the smallest one that starts like this; depth, the number of turns;
    parent_conv_id, the conv_id of the sequence without its last turn; n_convs, the conversations that start
    like this; n_children, the different next turns; n_leaves, the sequences at or below this one that nothing
    continues; saved_tokens, the words that needn't be read again if each sequence at or below this one is read
    once; ends_sha256, the SHA-256 of the conversations that end here, their numbers in order and joined by commas.

    Turns are ordered by ``turn``, NULL first, equal ones by a digest of role and text; repeated rows are
    repeated turns. NULL as role or text counts as empty. Rows without a conv_id are ignored, and so are other
    columns. Without conversations there are no rows. A task holds a shard of whole conversations, so a single
    conversation's prefixes must fit in its memory.
    """
    paths = stage_table(_paths(turns, turns.select("conv_id").limit(0) if conv_ids is None else conv_ids), "trie_paths")
    nodes = stage_table(_nodes(paths), "trie_nodes")
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(paths.count() // ROWS_PER_SHARD + 1)).alias("shard")
    sums = (
        paths.select(shard, *_CODE, "parent_a", "parent_b", "depth").groupBy("shard")
        .cogroup(nodes.select(shard, *_CODE, "n_convs", "n_ends", "n_words").groupBy("shard"))
        .applyInArrow(_subtree_sums, _SUMS)
    )
    parts = nodes.unionByName(sums, allowMissingColumns=True).unionByName(_ends(paths), allowMissingColumns=True)
    first = [F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs")]
    total = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    return parts.groupBy(*_CODE).agg(*first, *total, F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
