"""Finding the components of a similarity graph from bands of candidates, without emitting all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.operators.components import connected_components
from listingmesh.session import stage_table

SMALL_GROUP = 24
CELL_NODES = 384
"""Nodes of a large group that one task compares with as many others at once."""

Compare = Callable[[pd.DataFrame, pd.DataFrame], tuple[np.ndarray, np.ndarray]]


def similar_pairs(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    details: DataFrame,
    compare: Compare,
    possible: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """Pairs (a, b) that connect every component of the similarity graph, and nothing else.

    ``members`` (band, node and more) puts nodes that may be similar into a common band. First the
    lowest node of each band, its lead, is compared with the others, which joins most of a group
    of similar nodes at the cost of one comparison a member. Bands with the same lead then form
    one group, and only its members that aren't in the same component yet are compared with each
    other: as pairs in small groups, and in large ones cell by cell inside tasks, which return one
    pair for every node that they join to another. So no pair that could join two components is missed.

    ``confirm`` takes pairs (a, b) and returns the similar ones. ``details`` (node and more) is
    what ``compare`` gets about the nodes of a cell's two sides; it returns row numbers of similar
    pairs, and may leave out those with equal ``component``. ``possible`` is a condition on the
    columns of two members, named by their prefixes, that similar nodes meet in at least one band.
    """
    possible = possible or (lambda a, b: F.lit(True))
    extra = [c for c in members.columns if c not in ("band", "node")]
    leads = stage_table(members.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n"), "bands")
    members = stage_table(members.join(leads, "band"), "bands")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("band", "lead", *[F.col(c).alias(f"{name}_{c}") for c in ("node", *extra)])

    with_lead = side(members, "b").join(side(members.where("node = lead"), "a").drop("lead"), "band").where("a_node < b_node").where(possible("a", "b"))
    links = stage_table(confirm(stage_table(with_lead.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), "pairs")), "links")
    components = connected_components(links, "a", "b")

    group = stage_table(
        members.where("node <> lead").select("lead", "node").distinct().join(components, "node", "left")
        .select("lead", "node", F.coalesce("component", "node").alias("component")),
        "groups",
    )
    open_groups = stage_table(
        group.groupBy("lead").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("lead", "n"),
        "groups",
    )
    small = members.where("node <> lead").join(open_groups.where(F.col("n") <= SMALL_GROUP).select("lead"), "lead").join(components, "node", "left")
    small = stage_table(small.withColumn("component", F.coalesce("component", "node")), "groups")
    extra.append("component")
    pairs = side(small, "a").join(side(small, "b").drop("lead"), "band").where("a_node < b_node and a_component <> b_component").where(possible("a", "b"))
    links = links.unionByName(confirm(stage_table(pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), "pairs")))
    large = open_groups.where(F.col("n") > SMALL_GROUP)
    if not large.isEmpty():
        links = links.unionByName(_by_cells(group.join(large, "lead"), details, compare))
    return stage_table(links, "links")


def _by_cells(group: DataFrame, details: DataFrame, compare: Compare) -> DataFrame:
    """Links within groups (lead, node, component, n), each cut into blocks that meet pairwise in cells.

    A cell returns fewer links than it has nodes, however many of its pairs are similar.
    """
    blocks = F.ceil(F.col("n") / CELL_NODES).cast("int")
    placed = group.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "lead", "node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        low, high = (cell[cell["block"] == cell[c].iat[0]].reset_index(drop=True) for c in ("low", "high"))
        i, j = compare(low, high)
        a, b = stars(low["node"].to_numpy()[i], high["node"].to_numpy()[j])
        return pd.DataFrame({"a": a, "b": b})

    return cells.join(details, "node").groupBy("lead", "low", "high").applyInPandas(run, "a bigint, b bigint").distinct()


def similar_to_earlier(
    members: DataFrame, confirm: Callable[[DataFrame], DataFrame], details: DataFrame, compare: Compare, possible: Callable[[str, str], Column]
) -> DataFrame:
    """Every node that is similar to a lower one, once.

    Takes what ``similar_pairs`` takes, but ``compare`` may leave out pairs whose first node isn't
    the lower one. Each band's members are compared with its lowest node first. Those that aren't
    similar to it are compared with all lower members of the bands with the same lowest node: as
    pairs if there are few, else cell by cell inside tasks, which return a node at most once.
    """
    extra = [c for c in members.columns if c not in ("band", "node")]
    leads = stage_table(members.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n"), "bands")
    members = stage_table(members.join(leads, "band"), "bands")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("band", *[F.col(c).alias(f"{name}_{c}") for c in ("node", *extra)])

    def found(lower: DataFrame, higher: DataFrame) -> DataFrame:
        pairs = side(higher, "b").join(side(lower, "a"), "band").where("a_node < b_node").where(possible("a", "b"))
        pairs = stage_table(pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct(), "pairs")
        return stage_table(confirm(pairs).select(F.col("b").alias("node")).distinct(), "links")

    first = found(members.where("node = lead"), members.where("node <> lead"))
    others = members.where("node <> lead").join(first.withColumn("done", F.lit(True)), "node", "left").withColumn("open", F.col("done").isNull()).drop("done")
    others = stage_table(others, "groups")
    group = stage_table(others.select("lead", "node", "open").distinct(), "groups")
    sizes = stage_table(
        group.groupBy("lead").agg(F.count("*").alias("n"), F.count_if("open").alias("n_open")).where("n > 1 and n_open > 0"), "groups"
    )
    few = F.col("n") * F.col("n_open") <= SMALL_GROUP**2
    small = stage_table(others.join(sizes.where(few).select("lead"), "lead"), "groups")
    nodes = first.unionByName(found(small, small.where("open")))
    large = sizes.where(~few)
    if not large.isEmpty():
        nodes = nodes.unionByName(_higher_by_cells(group.join(large, "lead"), details, compare))
    return stage_table(nodes.distinct(), "links")


def _higher_by_cells(group: DataFrame, details: DataFrame, compare: Compare) -> DataFrame:
    """Open nodes of groups (lead, node, open, n, n_open) that are similar to a lower node of theirs.

    Blocks of all nodes meet blocks of open ones in cells.
    """
    def placed(rows: DataFrame, own: str, other: str, is_open: bool) -> DataFrame:
        blocks = {c: F.ceil(F.col(c) / CELL_NODES).cast("int") for c in (own, other)}
        block = F.pmod(F.xxhash64("node"), blocks[own]).cast("int")
        across = F.explode(F.sequence(F.lit(0), blocks[other] - 1))
        names = ("high", "low") if is_open else ("low", "high")
        return rows.select("lead", "node", F.lit(is_open).alias("open"), block.alias(names[0]), across.alias(names[1]))

    cells = placed(group, "n", "n_open", False).unionByName(placed(group.where("open"), "n_open", "n", True))

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        low, high = (cell[cell["open"] == side].reset_index(drop=True) for side in (False, True))
        if low.empty or high.empty:
            return pd.DataFrame({"node": np.zeros(0, np.int64)})
        return pd.DataFrame({"node": high["node"].to_numpy()[np.unique(compare(low, high)[1])]})

    return cells.join(details, "node").groupBy("lead", "low", "high").applyInPandas(run, "node bigint").distinct()


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with the same components as the given ones: each node but the lowest of its component, after that lowest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    lowest, before = np.arange(len(nodes)), None
    while before is None or (lowest != before).any():
        before, low = lowest.copy(), np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, a, low)
        np.minimum.at(lowest, b, low)
        lowest = lowest[lowest]
    moved = lowest != np.arange(len(nodes))
    return nodes[lowest[moved]], nodes[moved]


def common_members(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``; sets are arrays without repeats."""
    values, column, count = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    keep = count[column] > 1
    used, column = np.unique(column[keep], return_inverse=True)
    rows, total = rows[keep], np.zeros((len(a), len(b)))
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, len(used), 8192):
        part = slice(*np.searchsorted(column, [start, start + 8192]))
        table = np.zeros((len(a) + len(b), 8192), np.float32)
        table[rows[part], column[part] - start] = 1
        total += table[: len(a)] @ table[len(a) :].T
    return total
