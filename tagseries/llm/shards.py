"""Token ids as binary files in training order.

Documents are encoded, joined end to end (with an end-of-text id after each) and
cut into sequences of equal length; the last one of each input partition is
filled up with end-of-text ids. A keyed Feistel permutation sends every
sequence to its place in the training order, walking on while it lands beyond
the last one, so the order needs no sort and no table. A range of places makes
a file of fixed-size records: place p stands in file ``p // records`` at byte
``p % records * 2 * length``, and reading can resume anywhere.

Ids are unsigned 16-bit little-endian; an id above 65,535 is an error.
Null and empty texts add their end-of-text id only. The documents must come
from files or a checkpoint, which read the same each time: they are encoded
once to count the sequences and once to write them, and a sequence beyond the
count is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tagseries.llm.bpe import BytePairCodec, worker_tables
from tagseries.llm.textbatch import pieces
from tagseries.session import ship_package
from tagseries.sinks.files import full_path, open_filesystem

ROUNDS = 6


def training_places(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 ... total - 1."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    places, out = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(out):
        left, right = places[out] >> np.uint64(half), places[out] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        places[out] = left << np.uint64(half) | right
        out = out[places[out] >= total]
    return places.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], encode, end_id: int, length: int) -> Iterator[tuple[np.ndarray, list[int | None]]]:
    """(ids, keys of the documents in them) of each sequence of a partition."""
    ids, keys = np.zeros(0, np.uint16), []  # what is left over, and (key, where it ends) of its documents
    for batch in batches:
        row = 0
        for text, offsets in pieces(batch.column(1)):
            tokens, firsts = encode(text, offsets)
            rows = len(offsets) - 1
            if max(end_id, tokens.max(initial=0)) > 65535:
                raise ValueError("a token id above 65,535 doesn't fit in 16 bits")
            joined = np.insert(tokens, firsts[1:], end_id).astype(np.uint16)
            ends = firsts[1:] + np.arange(1, rows + 1) + len(ids)
            keys += zip(batch.column(0).slice(row, rows).to_pylist(), ends.tolist())
            ids, row, at, first = np.concatenate([ids, joined]), row + rows, 0, 0
            while at + length <= len(ids):
                last = first
                while keys[last][1] < at + length:
                    last += 1
                yield ids[at:at + length], [k for k, _ in keys[first:last + 1]]
                first = last + (keys[last][1] == at + length)
                at += length
            ids, keys = ids[at:], [(k, end - at) for k, end in keys[first:]]
    if len(ids):
        yield np.append(ids, np.full(length - len(ids), end_id, np.uint16)), [k for k, _ in keys]


def write_training_order(docs: DataFrame, codec: BytePairCodec, folder: str, end_id: int, key: str = "doc_id", text: str = "text",
                         length: int = 2048, records: int = 4096, seed: int = 17) -> DataFrame:
    """Write ``docs`` to ``folder/<number>.bin``; (place, file, byte_offset, doc_ids) for each sequence.

    Each file is written under another name and then moved, so a repeated task does no harm.
    """
    ship_package(docs.sparkSession)
    keys_type = ArrayType(docs.schema[key].dataType)
    keys_arrow, keys_sql = to_arrow_type(keys_type), keys_type.simpleString()
    encoder, texts, folder = codec.worker_key, docs.select(key, text), full_path(docs.sparkSession, folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = worker_tables(*encoder)
        tokens = sum(tables.count(data, offsets) + len(offsets) - 1 for batch in batches for data, offsets in pieces(batch.column(1)))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([-(-tokens // length)], pa.int64())})

    counts = {r["part"]: r["n"] for r in texts.mapInArrow(count, "part int, n long").collect()}  # one number a partition
    firsts, total = {}, 0
    for part in sorted(counts):
        firsts[part], total = total, total + counts[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        places = training_places(np.arange(firsts[part], firsts[part] + counts[part]), total, seed)
        for ids, keys in _sequences(batches, worker_tables(*encoder).encode, end_id, length):
            if number == len(places):
                raise ValueError("the documents changed between two reads; write them to a table first")
            yield pa.RecordBatch.from_pydict({"place": pa.array([places[number]], pa.int64()), "doc_ids": pa.array([keys], keys_arrow),
                                              "ids": pa.array([ids.astype("<u2").tobytes()], pa.binary())})
            number += 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_filesystem(folder)
        files.create_dir(base, recursive=True)
        number = name = stream = None
        for batch in batches:
            for file, ids in zip(batch.column("file").to_pylist(), batch.column("ids")):
                if file != number:
                    if stream:
                        stream.close()
                        files.move(name, f"{base}/{number:08d}.bin")
                    number, name = file, f"{base}/.{file:08d}.{uuid.uuid4().hex}"
                    stream = files.open_output_stream(name)
                stream.write(ids.as_buffer())
            yield batch.select(["place", "file", "byte_offset", "doc_ids"])
        if stream:
            stream.close()
            files.move(name, f"{base}/{number:08d}.bin")

    sequences = texts.mapInArrow(place, f"place long, doc_ids {keys_sql}, ids binary")
    sequences = sequences.withColumns({"file": F.expr(f"place div {records}"), "byte_offset": F.col("place") % records * 2 * length})
    ranged = sequences.repartitionById(max(1, -(-total // records)), F.col("file").cast("int")).sortWithinPartitions("place")
    return ranged.mapInArrow(write, f"place long, file long, byte_offset long, doc_ids {keys_sql}").checkpoint()
