"""Repeated passages: bytes covered by a string of a given length that occurs more than once.

A text is cut into segments by content: every string of ``length`` bytes
belongs to the ``_ANCHOR`` bytes in it with the smallest hash (the first of
them), so equal strings have equal anchors wherever they stand. Segments with
the same anchor meet in a task. There a Burrows-Wheeler transform of the
segments is searched backwards, breadth first: extending the intervals of all
strings of one more byte each time marks the places where sorted suffixes part,
by increasing common prefix. It stops at ``length``; suffixes that haven't
parted by then share a repeated string.

Equal segments are sent once, with their number of occurrences. Where more
segments share an anchor than a task should hold, Spark compares them string by
string, by 128-bit hashes of all their strings, which gives the same answer.

Texts are UTF-8 bytes, read whole; a null counts as empty. Repeated rows are
copies, so each one's strings occur elsewhere. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.hamming import in_whole_groups
from tagseries.llm.textbatch import binary_column, column_function, flat, pieces
from tagseries.session import new_run_dir, ship_package

LENGTH = 400
_ANCHOR = 128
#: Bytes of segments with one anchor that a task compares by the transform, and that it transforms at once.
GROUP_BYTES = 4 << 20
BATCH_BYTES = 1 << 17
#: Copies of a text's or segment's findings, so that the rows that wait for them don't meet in one task.
#: Segments need them only where their anchor occurs more than this often.
SALTS = 16
CROWD = 1000
#: Whether Spark removes shuffle files once the query that wrote them has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTE_HASH = np.random.default_rng(13).integers(0, 2**63, 256, dtype=np.uint64)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def find_segments(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, anchor's hash, start, strings): each segment holds the strings of ``length`` bytes at ``start`` and following places."""
    anchor = min(_ANCHOR, length)
    if len(text) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes, reach = _BYTE_HASH[text], 1
    while reach < anchor:  # hashes of twice as many bytes each time, the last ones overlapping
        step = min(reach, anchor - reach)
        hashes = (hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[step:] + np.uint64(0x632BE59BD9B4E019))
        hashes ^= hashes >> np.uint64(29)
        reach += step
    # the smallest hash, and of equal ones the first
    best = _window_minimum(hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1)
    at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + length <= offsets[row + 1])
    at, row = at[inside], row[inside]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (row[1:] != row[:-1]))) if len(at) else inside
    return row[first], hashes[at[first]].view(np.int64), inside[first] - offsets[row[first]], np.diff(np.append(first, len(at)))


def _beginnings(text: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes (up to 7) of every suffix as a number in their order; shorter suffixes come before longer ones."""
    padded = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    word = np.zeros(len(text), np.uint64)
    for k in range(size):
        word = word << np.uint64(8) | np.where(left > k, padded[k:len(text) + k], np.uint64(0))
    return word << np.uint64(8) | np.minimum(left, size).astype(np.uint64)


def sorted_suffixes(text: np.ndarray, segment: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes; a suffix ends with its segment, ``left`` places on.

    The sorted beginning doubles each round, and only suffixes that are still equal are sorted again.
    """
    size = len(text)
    word = _beginnings(text, left, 7)
    order = np.argsort(word)
    rank = np.zeros(size, np.int64)  # the first place of a group of suffixes that are still equal
    starts = np.append(True, word[order[1:]] != word[order[:-1]])
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
    reach = 7
    while True:
        alone = np.append(starts[1:], True) & starts
        open_places = np.flatnonzero(~alone)
        if not len(open_places):
            return order
        suffixes = order[open_places]
        # what follows; suffixes that have ended come first, in the order of their segments
        more = left[suffixes] > reach
        follow = np.where(more, rank[np.minimum(suffixes + reach, size - 1)] + size, segment[suffixes])
        again = np.argsort(rank[suffixes] * (2 * size) + follow)
        suffixes, follow = suffixes[again], follow[again]
        order[open_places] = suffixes
        group = rank[suffixes]
        starts[open_places] = np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1]))
        rank[suffixes] = np.maximum.accumulate(np.where(starts[open_places], open_places, 0))
        reach *= 2


def parted_before(text: np.ndarray, order: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order``, whether its suffix shares less than ``length`` bytes with the one before.

    Where ``left`` is 0 stands a segment's end mark; all end marks differ and come first.
    """
    size = len(order)
    before = np.where(left[order - 1] == 0, 256, text[order - 1].astype(np.int32))  # the transform; 256 where a segment begins
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    steps = place[order - 1]  # where the suffix that is one byte longer stands
    # suffixes that part within their first bytes are known from these; from there on, string by longer string
    known = min(7, length)
    begin, short = _beginnings(text, left, known)[order], left[order] < known
    parted = np.ones(size + 1, bool)
    parted[1:size] = (begin[1:] != begin[:-1]) | short[1:] | short[:-1]
    # the open strings: the places of their suffixes, and which string each belongs to
    places, string = np.arange(size), np.cumsum(parted[:size])
    for _ in range(known, length):
        if not len(places):
            break
        # suffixes that begin with one more byte and the same string stand side by side; segments' beginnings
        # lead to end marks, which have parted
        string, places = string * 257 + before[places], steps[places]
        by_place = np.argsort(places)
        string, places = string[by_place], places[by_place]
        last = np.append(string[1:] != string[:-1], True)
        ends = places[last] + 1
        new = ~parted[ends]
        parted[ends] = True
        string = np.cumsum(last) - last
        open_still = new[string]
        string, places = string[open_still], places[open_still]
    return parted[:size]


def repeated_strings(text: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each place of ``text`` occurs more than once; segment i counts ``copies[i]`` times."""
    # an end mark follows each segment
    ends = offsets[1:] + np.arange(len(copies))
    segment = np.repeat(np.arange(len(copies)), np.diff(offsets) + 1)
    left = ends[segment] - np.arange(len(segment))
    marked = np.zeros(len(segment), np.uint8)
    marked[left > 0] = text
    order = sorted_suffixes(marked, segment, left)
    group = np.cumsum(parted_before(marked, order, left, length)) - 1
    whole = left[order] >= length
    times = np.bincount(group, weights=np.where(whole, copies[segment[order]], 0))
    found = np.zeros(len(segment), bool)
    found[order] = whole & (times[group] > 1)
    return found[left > 0]


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _compare_groups(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings (anchor, content, from, until) in a table of whole groups of segments."""
    anchors = table.column("anchor").to_numpy()
    text, offsets = flat(table.column("bytes").combine_chunks())
    copies = table.column("copies").to_numpy()
    groups = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    ends = np.append(groups[1:], len(anchors))
    done = 0
    while done < len(groups):
        last = max(done + 1, int(np.searchsorted(offsets[ends], offsets[groups[done]] + BATCH_BYTES, "right")))
        a, b = groups[done], ends[last - 1]
        places = offsets[a:b + 1] - offsets[a]
        begin, end = _runs(repeated_strings(text[offsets[a]:offsets[b]], places, copies[a:b], length))
        row = np.searchsorted(places, begin, "right") - 1
        part = table.slice(a, b - a).select(["anchor", "content"]).take(pa.array(row)).combine_chunks()
        yield pa.RecordBatch.from_arrays([part.column("anchor").combine_chunks(), part.column("content").combine_chunks(),
                                          pa.array(begin - places[row]), pa.array(end - places[row])], ["anchor", "content", "begin", "end"])
        done = last


def _hash_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            content = batch.column("bytes")[row].as_py()
            places = np.arange(len(content) - length + 1)
            digests = [xxhash.xxh3_128_digest(content[p:p + length]) for p in places]
            same = {name: pa.repeat(batch.column(name)[row], len(places)) for name in ("anchor", "content", "copies")}
            yield pa.RecordBatch.from_arrays([*same.values(), pa.array(places), pa.array(digests, pa.binary())], [*same, "begin", "string"])


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder: smaller there than a checkpoint. What Spark shuffled for it is then removed."""
    spark = rows.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(node, spans) for each ``node`` of ``texts(node, text)`` with repeated strings: the byte ranges (begin, end) they cover.

    Rows of one node are copies of one text.
    """
    ship_package(texts.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for text, offsets in pieces(batch.column("text")):
                row, anchor, start, strings = find_segments(text, offsets, length)
                data, begin = memoryview(text), offsets[row] + start
                content = [xxhash.xxh3_64_intdigest(data[b:e]) for b, e in zip(begin.tolist(), (begin + strings + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(pa.array(row + done)), pa.array(anchor), pa.array(np.array(content, np.uint64).view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32))], ["node", "anchor", "content", "start", "strings"])
                done += len(offsets) - 1

    found = _saved(texts.mapInArrow(segments, "node binary, anchor long, content long, start int, strings int"), "segments")
    # most anchors occur once; what they hold goes no further. The others are saved, so that Spark knows their size before it joins
    often = _saved(found.groupBy("anchor").count().where("count > 1")
                   .select("anchor", F.when(F.col("count") > CROWD, SALTS).otherwise(1).alias("salts")), "anchors")
    found = found.join(often, "anchor")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("node", "start", "strings")).alias("one"))
    size = distinct.groupBy("anchor").agg((F.sum(F.col("one.strings") + length - 1) > group_bytes).alias("crowded"))
    wanted = distinct.join(size, "anchor").select("anchor", "content", "copies", "crowded", "one.*")
    # the bytes of one text for each content, cut out where the text is
    places = wanted.groupBy("node").agg(F.collect_list(F.struct("anchor", "content", "copies", "crowded", "start", "strings")).alias("places"))
    cut = F.call_function("substring", F.col("text"), F.col("place.start") + 1, F.col("place.strings") + length - 1)
    held = _saved(texts.groupBy("node").agg(F.first("text").alias("text")).join(places, "node").select("text", F.explode("places").alias("place"))
                  .select("place.anchor", "place.content", "place.copies", "place.crowded", cut.alias("bytes")), "contents")
    runs = in_whole_groups(held.where("not crowded").drop("crowded"), ["anchor"], [], lambda table: _compare_groups(table, length),
                           "anchor long, content long, begin long, end long")
    strings = held.where("crowded").mapInArrow(lambda batches: _hash_strings(batches, length), "anchor long, content long, copies long, begin long, string binary")
    twice = strings.groupBy("string").agg(F.sum("copies").alias("times")).where("times > 1").select("string")
    runs = runs.union(strings.join(twice, "string").select("anchor", "content", "begin", F.col("begin") + 1))
    runs = (runs.groupBy("anchor", "content").agg(F.collect_list(F.struct("begin", "end")).alias("runs")).join(often, "anchor")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts"))
    met = found.select("node", "anchor", "content", "start", F.floor(F.rand(5) * F.col("salts")).cast("int").alias("salt")).join(runs, ["anchor", "content", "salt"])
    spans = met.select("node", F.explode("runs").alias("run"), "start").select(
        "node", F.struct((F.col("start") + F.col("run.begin")).alias("begin"), (F.col("start") + F.col("run.end") + length - 1).alias("end")).alias("span"))
    return spans.groupBy("node").agg(F.array_sort(F.collect_set("span")).alias("spans")).select("node", joined_spans("spans").alias("spans"))


def joined_spans(spans: str) -> Column:
    """Sorted spans (begin, end) with those that overlap or touch made one; the later of two spans must also end later."""
    def apart(before: Column, after: Column) -> Column:  # also at either end of the list, where one of them is null
        return F.coalesce(after["begin"] > before["end"], F.lit(True))

    first = F.filter(spans, lambda s, i: apart(F.get(spans, i - 1), s))
    last = F.filter(spans, lambda s, i: apart(s, F.get(spans, i + 1)))
    return F.zip_with(first, last, lambda a, b: F.struct(a["begin"].alias("begin"), b["end"].alias("end")))


def _cut_out(batch: pa.StructArray) -> pa.Array:
    """(n_bytes, n_removed, n_spans, kept) of texts and the spans to remove, a few megabytes at a time."""
    done, parts = 0, []
    for _, offsets in pieces(batch.field("text")):
        parts.append(_cut_piece(batch.slice(done, len(offsets) - 1)))
        done += len(offsets) - 1
    return pa.concat_arrays(parts or [_cut_piece(batch)])


def _cut_piece(batch: pa.StructArray) -> pa.Array:
    text, offsets = flat(batch.field("text"))
    spans = batch.field("spans")
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    ends = spans.flatten()
    row = np.repeat(np.arange(len(counts)), counts)
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, offsets[row] + ends.field("begin").to_numpy(), 1)
    np.add.at(edges, offsets[row] + ends.field("end").to_numpy(), -1)
    removed = np.cumsum(edges)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(removed)])
    starts = removed.copy()
    starts[1:] &= ~removed[:-1] | np.isin(np.arange(1, len(text)), offsets)
    begun = np.concatenate([[0], np.cumsum(starts)])
    n_removed = before[offsets[1:]] - before[offsets[:-1]]
    kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - n_removed)])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets)), pa.array(n_removed), pa.array(begun[offsets[1:]] - begun[offsets[:-1]]), binary_column(text[~removed], kept)],
        ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``docs`` with ``cut``, a struct of n_bytes, n_removed, n_spans (runs removed) and kept (the bytes left); a column ``cut`` is replaced."""
    docs = docs.drop("cut")
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    node = F.unhex(F.substring(F.sha2(content, 256), 1, 32))
    texts = docs.select(node.alias("node"), content.alias("text")).where(F.octet_length("text") >= length)
    spans = repeated_spans(texts, length, group_bytes).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnsRenamed({"node": "_node", "spans": "_spans"})
    salted = docs.withColumns({"_node": node, "_salt": F.floor(F.rand(3) * SALTS).cast("int")})
    joined = salted.join(spans, ["_node", "_salt"], "left")
    cut = column_function(_cut_out, "n_bytes long, n_removed long, n_spans long, kept binary")
    return joined.withColumn("cut", cut(F.struct(content.alias("text"), F.col("_spans").alias("spans")))).drop("_node", "_salt", "_spans")
