"""Near-duplicate vectors: binary codes by iterative quantisation, then exact cosines.

A rotation is learned so that the signs of a rotated vector lose little of it
and each bit splits the vectors evenly. Codes that are close in one of four
parts meet in multi-index Hamming tables; meetings whose whole codes are close
are reranked with the original vectors in double precision. No link below the
cosine is ever made; a link between codes too far apart can be missed, so a
sample tells how close they must be (see ``choose_parts``).

Equal vectors are searched once and counted as often as they occur, so copies
are never paired with one another. Vectors of different lengths have no cosine,
so each length is searched by itself, with its own rotation. Vectors that are
null, zero, or hold null or non-finite components link with nothing. Rows that
repeat an id count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.components import components
from tagseries.llm.hamming import TASK, Part, close_pairs, forest, group_starts, in_whole_groups, meeting_places
from tagseries.llm.textbatch import column_function
from tagseries.session import ship_package

#: Reaches of four parts of 16 bits, from the cheapest up. One bit each finds 95 % of the pairs at a cosine
#: of 0.95 if vectors have no common direction; what they have in common brings codes of far vectors no closer, but moves near ones apart.
REACHES = [tuple((total + k) // 4 for k in range(4)) for total in range(4, 13)]
#: Compares all codes with one another.
ALL_PAIRS = ([Part((), 0)], 64)
#: Share of the pairs at the cosine that the parts must find in the fitting sample.
LEAST_FOUND = 0.93
#: Bits in which codes may always differ and still be reranked: four standard deviations over the mean at a cosine of 0.95.
CODE_DISTANCE = 16
#: Tables of so few vectors are compared in full, and so many vectors of a sample are compared with the others.
FEW_ROWS = 500


def learn_rotation(vectors: np.ndarray, bits: int = 64, rounds: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(centre, axes): the signs of (x - centre) @ axes are balanced codes of x."""
    centre = vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])
    spread = vectors - centre
    values, axes = np.linalg.eigh(spread.T @ spread)
    axes = axes[:, np.argsort(values)[::-1][:bits]]
    random = np.random.default_rng(seed)
    if axes.shape[1] < bits:  # short vectors: more bits than dimensions, along random mixtures
        turns = [np.linalg.qr(random.normal(size=(axes.shape[1], axes.shape[1])))[0] for _ in range(bits // axes.shape[1])]
        return centre, np.hstack([axes, *(axes @ turn for turn in turns)])[:, :bits]
    reduced = spread @ axes
    turn = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
        turn = (left @ right).T
    return centre, axes @ turn


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codes_of(units: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.packbits((units - centre) @ axes >= 0, axis=1, bitorder="little").view("<u8")[:, 0]


def choose_parts(units: np.ndarray, centre: np.ndarray, axes: np.ndarray, cosine: float, seed: int = 7) -> tuple[list[Part], int]:
    """The cheapest parts, and a code distance, that find ``LEAST_FOUND`` of the near pairs of a sample.

    Each vector is paired with two at exactly the cosine from it: one turned as two others differ, and one turned
    at random within the directions that the vectors have. Near pairs of the sample itself are judged as well.
    """
    if len(units) <= FEW_ROWS:
        return ALL_PAIRS
    random = np.random.default_rng(seed)
    values, basis = np.linalg.eigh((units - centre).T @ (units - centre))
    basis = basis[:, values > 1e-9 * values[-1]]
    codes, differing = codes_of(units, centre, axes), []
    for turn in (units[random.permutation(len(units))] - units, random.normal(size=(len(units), basis.shape[1])) @ basis.T):
        turn -= np.einsum("ij,ij->i", turn, units)[:, None] * units
        size = np.linalg.norm(turn, axis=1)
        some = size > 1e-9
        turned = cosine * units[some] + np.sqrt(max(0.0, 1 - cosine**2)) * turn[some] / size[some, None]
        differing.append(codes[some] ^ codes_of(turned, centre, axes))
    a, b = np.nonzero(units[:FEW_ROWS] @ units.T >= cosine)
    a, b = a[a < b], b[a < b]
    if len(a) >= FEW_ROWS:
        differing.append(codes[a] ^ codes[b])
    differing = [d for d in differing if len(d)]
    distance = max([CODE_DISTANCE, *(int(np.quantile(np.bitwise_count(d), 0.999)) for d in differing)])
    for reaches in REACHES:
        parts = [Part(tuple(range(16 * k, 16 * k + 16)), reach) for k, reach in enumerate(reaches)]
        met = [reduce(np.logical_or, (np.bitwise_count(d & np.uint64(p.mask)) <= p.reach for p in parts)) for d in differing]
        if all(m.mean() >= LEAST_FOUND for m in met):
            return parts, distance
    return ALL_PAIRS


def usable(vector: str) -> Column:
    """Whether a vector has a direction."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_links(distinct: DataFrame, cosine: float, fit_rows: int) -> DataFrame:
    """Rows (a, b, n) for vectors of one length: ``n`` counts links of node ``a``, and pairs (a, b) connect what links connect."""
    sample = unit_rows(distinct.orderBy("node").limit(fit_rows).select("vector").toArrow().column(0).combine_chunks())
    centre, axes = learn_rotation(sample)
    parts, distance = choose_parts(sample, centre, axes, cosine)

    def code_of(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.int64())
        return pa.array(codes_of(unit_rows(column), centre, axes).view("<i8"))

    codes = distinct.select("node", column_function(code_of, "long")(F.col("vector")).alias("code"))

    def meet(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """The members of each meeting place that have a partner worth reranking there."""
        wanted = np.zeros(table.num_rows, bool)
        for a, b in close_pairs(table, parts, distance):
            wanted[a] = wanted[b] = True
        yield from table.filter(pa.array(wanted)).combine_chunks().to_batches()

    columns = [*TASK, "block", "cleared", "node", "code"]
    places = meeting_places(codes, parts).select(columns)
    met = in_whole_groups(places, TASK, ["cleared"], meet, "part int, key long, left int, right int, block int, cleared int, node long, code long")

    def rerank(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Exact cosines of the pairs of each place: links per node, and links that keep them connected."""
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        starts = group_starts(table, TASK)
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            part = table.slice(start, end - start)
            units = unit_rows(part.column("vector").combine_chunks())
            counts, ends = np.zeros(len(units), np.int64), []
            for a, b in close_pairs(part, parts, distance):
                linked = np.concatenate([np.zeros(0, bool)] + [
                    np.einsum("ij,ij->i", units[a[k:k + 65536]], units[b[k:k + 65536]]) >= cosine for k in range(0, len(a), 65536)])
                a, b = a[linked], b[linked]
                np.add.at(counts, a, copies[start + b])
                np.add.at(counts, b, copies[start + a])
                ends.append(forest(node[start:end], a, b))
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(node[start:end][some]), pa.array(node[start:end][some]), pa.array(counts[some])], ["a", "b", "n"])
            for a, b in ends:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], ["a", "b", "n"])

    placed = met.join(distinct.select("node", "vector", "copies"), "node")
    return in_whole_groups(placed, TASK, ["cleared"], rerank, "a long, b long, n long").checkpoint()


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, fit_rows: int = 20000) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    ``n_links`` counts the other vectors within the cosine, ``component_id`` is the smallest key
    that links lead to. Each length's rotation is learned from at most ``fit_rows`` vectors, chosen by hash.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    good = usable("vector")
    # equal vectors get one node, numbered by a hash of their content
    distinct = (rows.where(good).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                .withColumn("node", F.xxhash64("vector")).checkpoint())
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length").collect()
    found = spark.createDataFrame([], "a long, b long, n long")
    for row in lengths:
        found = found.union(find_links(distinct.where(F.size("vector") == row["length"]), cosine, fit_rows))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = (distinct.join(components(found.select("a", "b")), "node", "left").join(links, "node", "left")
             .select("vector", "first", "copies", F.coalesce("component", "node").alias("group"), F.coalesce("others", F.lit(0)).alias("others")))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    linked = named.join(smallest, "group").select("vector", "component_id", (F.col("copies") - 1 + F.col("others")).alias("n_links"))
    with_links = rows.where(good).join(linked, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~good).select("id", F.lit(0).cast("long"), "id")
    return with_links.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
