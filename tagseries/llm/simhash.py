"""Near-duplicate detection by SimHash, searched with a generalised pigeonhole.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it. Fingerprints within ``distance`` bits link, and links connect
documents into groups. A null text or one without a word has fingerprint zero,
which links like any other; a text shorter than a shingle is one shingle.

The search groups correlated bits into parts and gives each part its own reach:
dynamic programming takes the split with the fewest estimated keys and
candidates, from bit counts over all fingerprints. All found pairs are checked
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.components import components
from tagseries.llm.hamming import TASK, Part, close_pairs, forest, in_whole_groups, meeting_places
from tagseries.llm.textbatch import column_function
from tagseries.session import ship_package

SEED = 42
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b"\t\n\v\f\r" else c for c in range(256))
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint_of(text: str, size: int) -> int:
    """The fingerprint of one text over shingles of ``size`` words, as a signed 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    last = ends[min(size, len(words)) - 1:] - 1
    counts, total, digest = np.zeros(64, np.int64), len(last), xxhash.xxh64_intdigest
    for at in range(0, total, _SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + _SHINGLES_AT_ONCE].tolist(), last[at:at + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> Column:
    """Each text's fingerprint as a long column over ``docs``."""
    ship_package(docs.sparkSession)

    def run(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", shingle_words) for t in column], pa.int64())

    return column_function(run, "long")(F.col(text))


def bit_counts(codes: DataFrame) -> tuple[int, np.ndarray]:
    """How many codes there are, and how often each two bits are set together (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            sums += bits.T.astype(np.float64) @ bits
        a, b = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(a * 64 + b), pa.array(sums[a, b])], ["pair", "n"])

    together = np.zeros(4096)
    for row in codes.select("code").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        together[row["pair"]] = row["n"]
    return codes.count(), together.reshape(64, 64)


def split_bits(rows: int, together: np.ndarray, distance: int) -> list[Part]:
    """The cheapest parts and reaches that miss no pair within ``distance`` bits.

    With reaches r, all pairs are found if the sum of r + 1 is over ``distance``. For each
    number of parts, the steps of r + 1 are dealt out by dynamic programming over the
    estimated cost: keys written plus candidate pairs read, per code.
    """
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best, chosen = inf, []
    for count in range(1, distance + 2):
        groups = _related_groups(related, count)
        costs = [[0.0] + [_cost(rows, share[g], differ[g], reach) for reach in range(distance + 1)] for g in groups]
        table: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] + [(inf, ())] * (distance + 1)
        for cost in costs:
            table = [min((table[total - steps][0] + cost[steps], (*table[total - steps][1], steps)) for steps in range(total + 1))
                     for total in range(distance + 2)]
        if table[-1][0] < best:
            best, chosen = table[-1][0], [Part(tuple(map(int, g)), steps - 1) for g, steps in zip(groups, table[-1][1]) if steps]
    return chosen


def _related_groups(related: np.ndarray, count: int) -> list[np.ndarray]:
    """Bits in ``count`` groups of near equal size, each joined by the bits most correlated with it."""
    left, groups = set(range(64)), []
    for k in range(count):
        group = [min(left)]
        left.discard(group[0])
        while len(group) < (64 + k) // count:
            bit = max(left, key=lambda b: (related[b, group].mean(), -b))
            group.append(bit)
            left.discard(bit)
        groups.append(np.array(sorted(group)))
    return groups


def _cost(rows: int, share: np.ndarray, differ: np.ndarray, reach: int) -> float:
    """Keys and expected candidates of one code in a part, if bits differ independently."""
    keys, apart = np.zeros(reach + 1), np.zeros(reach + 1)
    keys[0] = apart[0] = 1.0
    for s, d in zip(share, differ):
        keys[1:] += keys[:-1] * s
        apart[1:] = apart[1:] * (1 - d) + apart[:-1] * d
        apart[0] *= 1 - d
    # a key is written, shuffled and sorted; a candidate is one comparison in memory
    return 20 * keys.sum() + rows * apart.sum()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4,
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """(key, fingerprint, component_id, group) for each row of ``docs``, and the narrow columns of ``carry``.

    The component is the smallest key that links lead to, its own included. Documents with
    equal fingerprints are searched as one, so copies cost no comparisons. A row without a
    key keeps its fingerprint and joins its group; a group without any key has a null
    component, and ``group`` tells such groups apart.
    """
    carry = carry or {}
    prints = docs.select(F.col(key).alias("id"), fingerprints(docs, text, shingle_words).alias("code"), *(c.alias(n) for n, c in carry.items())).checkpoint()
    codes = prints.groupBy("code").agg(F.min("id").alias("first")).checkpoint()
    parts = split_bits(*bit_counts(codes), distance)

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node = table.column("node").to_numpy()
        for a, b in close_pairs(table, parts, distance):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(node, a, b)], ["a", "b"])

    places = meeting_places(codes.select(F.col("code").alias("node"), "code"), parts)
    groups = components(in_whole_groups(places, TASK, ["cleared"], link, "a long, b long"))
    named = codes.join(groups, codes["code"] == groups["node"], "left").select("code", "first", F.coalesce("component", "code").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "group").select("code", "component_id", "group")
    return prints.join(found, "code").select(F.col("id").alias(key), F.col("code").alias("fingerprint"), "component_id", "group", *carry)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest key (rows without a key last)."""
    content = [F.col(f"`{c}`") for c in docs.columns]
    row = {"_row": F.xxhash64(*content), "_also": F.xxhash64(F.lit(1), *content)}  # together they stand for the whole row
    found = near_duplicates(docs, key, text, carry=row, **settings)
    first = F.min(F.struct(F.col(key).isNull().alias("without"), key, "_row", "_also")).alias("first")
    kept = found.groupBy("group").agg(first).select("first._row", "first._also")
    # repeated rows meet before the join, where each task already drops its own
    return docs.withColumns(row).dropDuplicates(list(row)).join(kept, list(row), "left_semi").select(docs.columns)
