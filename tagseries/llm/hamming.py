"""Search for 64-bit codes that differ in few bits, without comparing all pairs.

The bits are split into parts, each with its own reach. Codes that differ in at
most that many bits of a part meet under a common key: both clear the bits that
the other doesn't have. If the reaches plus one add up to more than a distance,
no pair within that distance is missed in every part. A pair that meets in
several parts counts in the first alone.

A key that many codes share is cut into blocks, and every two blocks are
compared in a task of their own, so no group outgrows a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.textbatch import ragged
from tagseries.session import ship_package

#: Codes of one key that a task compares with one another, or with as many others.
BLOCK_ROWS = 4096
_PAIRS_AT_ONCE = 1 << 20
TASK = ["part", "key", "left", "right"]


class Part(NamedTuple):
    """Bits of a code, and how many of them may differ for two codes to meet."""

    bits: tuple[int, ...]
    reach: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def keys_of(codes: np.ndarray, parts: list[Part]) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(part, rows, keys, bits cleared) for every way to clear up to the part's reach of set bits."""
    for number, part in enumerate(parts):
        own = codes & np.uint64(part.mask)
        for cleared in range(part.reach + 1):
            for chosen in combinations(part.bits, cleared):
                bits = np.uint64(sum(1 << b for b in chosen))
                rows = np.flatnonzero(own & bits == bits)
                yield number, rows, own[rows] & ~bits, cleared


def meeting_places(nodes: DataFrame, parts: list[Part]) -> DataFrame:
    """Rows (part, key, left, right, block, cleared, node, code): each code under each of its keys, in blocks.

    ``nodes`` has a long ``node`` and a long ``code``.
    """
    ship_package(nodes.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                node, code = (batch.column(c).slice(at, 2048).to_numpy(zero_copy_only=False) for c in ("node", "code"))
                found = list(keys_of(code.view(np.uint64), parts))
                rows = np.concatenate([x[1] for x in found])
                part, cleared = (np.repeat(np.array([x[k] for x in found], np.int32), [len(x[1]) for x in found]) for k in (0, 3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(np.concatenate([x[2] for x in found]).view(np.int64)), pa.array(cleared),
                     pa.array(node[rows]), pa.array(code[rows])], ["part", "key", "cleared", "node", "code"])

    placed = nodes.select("node", "code").mapInArrow(spread, "part int, key long, cleared int, node long, code long")
    crowded = (placed.groupBy("part", "key").count().where(F.col("count") > BLOCK_ROWS)
               .select("part", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    placed = placed.join(crowded, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (placed.select("*", others)
            .select("part", "key", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "block", "cleared", "node", "code"))


def in_whole_groups(rows: DataFrame, by: list[str], order: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Give ``work`` tables of whole groups, many small ones at a time, each sorted by ``by`` and ``order``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            first = group_starts(held, by)
            if len(first) > 1:
                yield from work(held.slice(0, first[-1]))
                held = held.slice(first[-1])
        if held is not None and held.num_rows:
            yield from work(held)

    return rows.repartition(*by).sortWithinPartitions(*by, *order).mapInArrow(run, schema)


def group_starts(table: pa.Table, by: list[str]) -> np.ndarray:
    """Rows at which a group begins, in a table sorted by ``by``."""
    columns = [table.column(c).to_numpy() for c in by]
    change = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns), np.zeros(max(0, table.num_rows - 1), bool))
    return np.append(0, np.flatnonzero(change) + 1) if table.num_rows else np.zeros(0, np.int64)


def close_pairs(table: pa.Table, parts: list[Part], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of a table of whole meeting places (sorted by ``cleared`` within each) whose codes
    differ in at most ``distance`` bits, each pair at one place only."""
    part, key, left, right, block, cleared, code = (table.column(c).to_numpy() for c in (*TASK, "block", "cleared", "code"))
    code, key = code.view(np.uint64), key.view(np.uint64)
    masks = np.array([p.mask for p in parts], np.uint64)
    reach = np.array([p.reach for p in parts])
    starts = group_starts(table, TASK)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
    # partners stand below a row and have cleared no more than the reach leaves over
    rank = group * 128 + cleared
    partners = np.searchsorted(rank, group * 128 + np.maximum(reach[part] - cleared, -1), "right") - np.arange(len(code)) - 1
    partners = np.maximum(partners, 0)
    done, total = 0, np.cumsum(partners)
    while done < len(code):
        end = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + _PAIRS_AT_ONCE, "right")))
        rows = np.arange(done, end)
        a, b = np.repeat(rows, partners[rows]), ragged(rows + 1, partners[rows])
        differ = code[a] ^ code[b]
        near = np.flatnonzero(np.bitwise_count(differ) <= distance)
        a, b, differ = a[near], b[near], differ[near]
        keep = (code[a] & code[b] & masks[part[a]]) == key[a]
        keep &= (block[a] != block[b]) | (left[a] == right[a])
        for earlier in range(len(parts)):
            keep &= (part[a] <= earlier) | (np.bitwise_count(differ & masks[earlier]) > reach[earlier])
        yield a[keep], b[keep]
        done = end


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest connected node) that connect what the links (nodes[a], nodes[b]) connect."""
    names, places = np.unique(nodes[np.concatenate([a, b])], return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(names))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        np.minimum.at(low, root, low.copy())
        low = low[low]
        if (low == root).all():
            break
        root = low
    joined = np.flatnonzero(root != np.arange(len(names)))
    return names[joined], names[root[joined]]
