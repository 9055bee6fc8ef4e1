"""Which columns of a table determine others, and with how many exceptions.

A column, or a pair, determines another if rows that are equal in the first are equal in the second. The
exceptions are the rows to remove for that to hold: in each group of equal determinants all rows but those
with the most frequent value. A rule can be counted wherever all rows with an equal determinant, or with an
equal dependent value, are together. So rows are dealt out once for each column, by its value, and every task counts
many rules over the rows that it holds. What is shuffled grows with the rows times the columns, not times the rules.

A frequent value would put too many rows together, so rows aren't dealt out by it. A pair with one goes by its
other value. If all values of a determinant are frequent, there are few such groups: each task counts its share
of the dependent values, and the shares are added up. Rules between frequent values only are counted from the few combinations of these.
"""

from __future__ import annotations

import sys
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.session import stage_table

BUCKET_ROWS = 100_000
"""About as many rows are counted together."""

FREQUENT = 50
"""A value is frequent if more than one in so many rows has it."""

# Ship the code of the counting function with it, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _literal(rows: list[tuple[int, ...]]) -> Column:
    return F.array(*[F.array(*[F.lit(x) for x in row]) for row in rows])


def _frequent_values(codes: DataFrame, n_rows: int) -> list[list[int]]:
    """The frequent values of every column."""
    top = codes.agg(*[F.expr(f"approx_top_k({c}, {FREQUENT}, {20 * FREQUENT})").alias(c) for c in codes.columns]).first()
    return [[x["item"] for x in top[c] or [] if x["count"] * FREQUENT > n_rows] for c in codes.columns]


def _deal_out(codes: DataFrame, frequent: list[Column], buckets: int) -> DataFrame:
    """Each row once for every column whose value isn't frequent: codes, a bit for each frequent one, lead (the column) and bucket."""
    bits = [F.when(is_frequent, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, is_frequent in enumerate(frequent)]
    leads = F.array(*[
        F.when(~is_frequent, F.struct(F.lit(i).alias("lead"), F.pmod(F.xxhash64(c), F.lit(buckets)).alias("bucket")))
        for i, (c, is_frequent) in enumerate(zip(codes.columns, frequent))
    ])
    return codes.select("*", reduce(Column.bitwiseOR, bits).alias("frequent"), F.inline(F.filter(leads, lambda lead: lead.isNotNull())))


def _most_frequent(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every group once, with its rows and those that have its most frequent value. Both are numbers from 0 on."""
    width = value.max() + 1
    both = np.sort(group * width + value)
    start = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    n, owner = np.diff(np.append(start, len(both))), both[start] // width
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[first], np.add.reduceat(n, first), np.maximum.reduceat(n, first)


def _count_bucket(rows: pa.Table, sets: list[tuple[int, ...]]) -> pa.Table:
    """Counts of all rules that rows dealt out by one column's values decide.

    Whole determinants are summed up, without ``determinant``. Those of frequent values are only in part here and stay apart.
    """
    lead, frequent = rows["lead"][0].as_py(), rows["frequent"].to_numpy()
    codes = [rows[c].to_numpy() for c in rows.column_names if c.startswith("c")]
    place = [np.unique(c, return_inverse=True)[1] for c in codes]
    found: list[tuple[int, int, list[int] | None, int, int]] = []
    for k, columns in enumerate(sets):
        if lead not in columns:
            continue
        for left_out, dependent in enumerate(columns):
            given = [i for i in columns if i != dependent]
            elsewhere = given if dependent == lead else [i for i in given if i < lead]  # other values that the rows would be dealt out by
            mask = sum(1 << i for i in elsewhere)
            held = np.flatnonzero(frequent & mask == mask) if mask else slice(None)
            group = place[given[0]][held]
            if not len(group):
                continue
            if len(given) == 2:
                group = np.unique(group * (place[given[1]].max() + 1) + place[given[1]][held], return_inverse=True)[1]
            _, n, most = _most_frequent(group, place[dependent][held])
            if dependent != lead:
                found.append((k, left_out, None, int(n.sum()), int(most.sum())))
                continue
            example = np.unique(group, return_index=True)[1]
            values = np.stack([codes[i][held][example] for i in given], axis=1).tolist()
            found += [(k, left_out, *row) for row in zip(values, n.tolist(), most.tolist())]
    types = {"set": pa.int32(), "place": pa.int32(), "determinant": pa.list_(pa.int64()), "n": pa.int64(), "most": pa.int64()}
    return pa.table({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(types.items())})


def _between_frequent(rows: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """Counts of all rules over rows (codes, NULL where a value isn't frequent, and n), as far as they are about frequent values only."""
    values = F.transform(_literal([(k, *s) for k, s in enumerate(sets)]), lambda s: F.struct(
        F.get(s, F.lit(0)).alias("set"), F.transform(F.slice(s, 2, 3), lambda i: F.get("codes", i)).alias("values"),
    ))
    known = F.filter(values, lambda s: ~F.exists(s["values"], lambda v: v.isNull()))
    counts = rows.select("n", F.inline(known)).groupBy("set", "values").agg(F.sum("n").alias("n"))
    determinants = F.transform(F.sequence(F.lit(0), F.size("values") - 1), lambda left_out: F.struct(
        left_out.alias("place"), F.filter("values", lambda _, k: k != left_out).alias("determinant"),
    ))
    groups = counts.select("set", "n", F.inline(determinants)).groupBy("set", "place", "determinant")
    return groups.agg(F.sum("n").alias("n"), F.max("n").alias("most"))


def column_dependencies(table: DataFrame, name: str) -> DataFrame:
    """One row per determinant (a column, or two joined by a comma) and further column: table_name, determinant, dependent, n_exceptions.

    Values compare exactly, by a 64-bit hash; NULL is a value. Repeated rows count each. An empty table has no exceptions.
    """
    spark, columns = table.sparkSession, table.columns
    sets = [s for size in (2, 3) for s in combinations(range(len(columns)), size)]
    rules = [(k, tuple(i for i in s if i != dependent), dependent) for k, s in enumerate(sets) for dependent in s]

    codes = table.select(*[F.xxhash64(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    n_rows = table.count()
    frequent = [F.col(c).isin(values) for c, values in zip(codes.columns, _frequent_values(codes, n_rows))]
    dealt = _deal_out(codes, frequent, n_rows // BUCKET_ROWS + 1)
    schema = "set int, place int, determinant array<bigint>, n bigint, most bigint"
    counted = dealt.groupBy("lead", "bucket").applyInArrow(lambda rows: _count_bucket(rows, sets), schema)
    combined = codes.select(F.array(*[F.when(f, F.col(c)) for c, f in zip(codes.columns, frequent)]).alias("codes"))
    between = _between_frequent(combined.groupBy("codes").agg(F.count(F.lit(1)).alias("n")), sets)

    most = F.when(F.col("determinant").isNull(), F.sum("most")).otherwise(F.max("most"))
    groups = counted.unionByName(between).groupBy("set", "place", "determinant").agg((F.sum("n") - most).alias("n"))
    exceptions = stage_table(groups.groupBy("set", "place").agg(F.sum("n").alias("n_exceptions")), "dependencies")
    named = [(k, sets[k].index(dependent), ",".join(columns[i] for i in given), columns[dependent]) for k, given, dependent in rules]
    return spark.createDataFrame(named, "set int, place int, determinant string, dependent string").join(exceptions, ["set", "place"], "left").select(
        F.lit(name).alias("table_name"), "determinant", "dependent", F.coalesce("n_exceptions", F.lit(0)).alias("n_exceptions")
    )
