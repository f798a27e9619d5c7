"""Byte-level BPE encoding and decoding.

``BytePairCodec.encode`` turns a text column into token ids, ``decode`` turns
ids back into the text's bytes. Ids travel as a binary column of little-endian
unsigned 32-bit integers: Spark hashes, measures and stores it without
unpacking. A null text encodes as an empty one (no ids).

The texts of a batch are split into pretokens by comparing neighbouring
character classes. Distinct pretokens fill matrices of one width each; every
round, each row merges its leftmost pair of lowest rank, and rows without a
pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tagseries.llm.textbatch import binary_column, column_function, pieces, ragged
from tagseries.session import ship_package

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
# Unicode white space, as \s in the split pattern has it
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WIDTHS = (8, 16, 32, 64, 128)
NO_RANK = np.int32(2**31 - 1)
PAD = 0xFF  # occurs in no UTF-8 text


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _class_table() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[list(WHITE_SPACE)] = SPACE
    return table


class _PairTable:
    """Rank of each mergeable pair of ids, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for one slot the last stays
            self.ranks[slots[free]] = values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; NO_RANK where they don't merge or an id is negative (padding)."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        out[(left < 0) | (right < 0)] = NO_RANK
        return out


class _Tables:
    """What a Python worker works out once from a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = _PairTable(ranks)
        self.classes = _class_table()
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        tokens = {rank: token for token, rank in ranks.items()}
        lengths = np.zeros(max(tokens, default=-1) + 1, np.int64)
        lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.token_lengths, self.token_starts = lengths, np.cumsum(lengths) - lengths
        self.token_bytes = np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8)

    def starts(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which a pretoken begins."""
        n = len(text)
        kinds = self.classes[text]
        at = np.flatnonzero(text >= 0xC0)
        if len(at):
            self._wide_classes(text, at, kinds)
        space = kinds == SPACE
        begins = np.ones(n + 1, bool)
        begins[1:n] = kinds[1:] != kinds[:-1]
        begins[1:n] &= (text[:-1] != 0x20) | space[1:]  # one space belongs to what follows it
        last = np.zeros(n, bool)  # the last white space before other text stands apart from those before
        last[:-1] = space[:-1] & ~space[1:]
        first_bytes = offsets[:-1][np.diff(offsets) > 0]
        last[first_bytes[1:] - 1] = False
        last = np.flatnonzero(last)
        for _ in range(2):
            last = last - ((text[last] & 0xC0) == 0x80)
        begins[last] = True
        fresh = np.zeros(n + 4, bool)
        fresh[first_bytes] = fresh[n:] = True
        begins[first_bytes] = True
        quotes = np.flatnonzero((text == 0x27) & begins[:n])
        quotes = quotes[~fresh[quotes + 1]]
        if len(quotes):
            one, two = text[quotes + 1], np.append(text, [0, 0, 0])[quotes + 2]
            pair = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
            pair &= ~fresh[quotes + 2]
            ends = np.where(pair, 3, np.where(np.isin(one, list(b"stmd")), 2, 0))
            quotes, ends = quotes[ends > 0], ends[ends > 0]
            begins[quotes + 1] = False
            begins[quotes + ends] = True
        return np.flatnonzero(begins[:n])

    def _wide_classes(self, text: np.ndarray, at: np.ndarray, kinds: np.ndarray) -> None:
        """Give all bytes of each character over one byte that character's class."""
        tail = np.append(text, [0x80, 0x80, 0x80]).astype(np.int32)
        lead = tail[at]
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        code = np.where(size == 2, lead & 0x1F, np.where(size == 3, lead & 0x0F, lead & 0x07))
        for k in (1, 2, 3):
            code = np.where(size > k, code << 6 | tail[at + k] & 0x3F, code)
        found = self.classes[np.minimum(code, 0x10FFFF)]
        kinds[at] = found
        for k in (1, 2, 3):
            more = (size > k) & (at + k < len(kinds))
            kinds[at[more] + k] = found[more]

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, and where each row's ids begin."""
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = self.starts(text, offsets)
        ids, counts, which = self._merged(text, starts)
        firsts = np.cumsum(counts) - counts
        sizes = counts[which]
        ends = np.append(0, np.cumsum(sizes))
        return ids[ragged(firsts[which], sizes)], ends[np.searchsorted(starts, offsets)]

    def count(self, text: np.ndarray, offsets: np.ndarray) -> int:
        """How many ids ``encode`` gives, without laying them out."""
        if not len(text):
            return 0
        _, counts, which = self._merged(text, self.starts(text, offsets))
        return int(np.bincount(which, minlength=len(counts)) @ counts)

    def _merged(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the distinct pretokens, how many each has, and which of them each pretoken is."""
        lengths = np.diff(np.append(starts, len(text)))
        which = np.zeros(len(starts), np.int64)  # the distinct pretoken of each pretoken
        ids, counts, known = [], [], 0
        padded = np.append(text, np.full(WIDTHS[-1], PAD, np.uint8))
        for low, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            if len(rows):
                cells = padded[starts[rows][:, None] + np.arange(width)]
                cells[np.arange(width) >= lengths[rows][:, None]] = PAD
                codes, distinct = _distinct(cells)
                which[rows] = known + codes
                got, sizes = self.merge(self._single_ids(distinct))
                ids.append(got)
                counts.append(sizes)
                known += len(distinct)
        for row in np.flatnonzero(lengths > WIDTHS[-1]):
            got = self.merge_long(text[starts[row]:starts[row] + lengths[row]].tobytes())
            which[row] = known
            ids.append(got)
            counts.append(np.array([len(got)]))
            known += 1
        return np.concatenate(ids), np.concatenate(counts), which

    def _single_ids(self, cells: np.ndarray) -> np.ndarray:
        return np.where(cells == PAD, np.int32(-1), self.single[cells])

    def merge(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a padded matrix to its end; ids row after row, and ids per row."""
        rows = np.arange(len(ids))
        done, done_rows = [], []
        ranks = self.pairs.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            rank = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            ended = rank == NO_RANK
            if ended.any():
                done.append(ids[ended])
                done_rows.append(rows[ended])
                ids, ranks, rows, best, rank = (x[~ended] for x in (ids, ranks, rows, best, rank))
                if not len(rows):
                    break
            height, width = ids.shape
            here = np.arange(height)
            ids[here, best] = rank
            keep = np.ones((height, width), bool)
            keep[here, best + 1] = False
            ids = ids[keep].reshape(height, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(height, width - 2)
            right = np.flatnonzero(best < width - 2)
            ranks[right, best[right]] = self.pairs.lookup(ids[right, best[right]], ids[right, best[right] + 1])
            left = np.flatnonzero(best > 0)
            ranks[left, best[left] - 1] = self.pairs.lookup(ids[left, best[left] - 1], ids[left, best[left]])
            used = width - 1
            while used > 1 and not (ids[:, used - 1] >= 0).any():  # padding stands at the right end
                used -= 1
            ids, ranks = ids[:, :used], ranks[:, :used - 1]
        counts = np.zeros(sum(map(len, done_rows)), np.int64)
        for block, at in zip(done, done_rows):
            counts[at] = (block >= 0).sum(axis=1)
        out, firsts = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts) - counts
        for block, at in zip(done, done_rows):
            out[ragged(firsts[at], counts[at])] = block[block >= 0]
        return out, counts

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long pretoken, with a heap: n log n steps instead of a matrix row's n * n."""
        parts = [bytes([b]) for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, parts[i] + parts[after[i]]))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, merged = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != merged:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = merged, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all rows, and where each row's bytes begin."""
        sizes = self.token_lengths[ids]
        ends = np.append(0, np.cumsum(sizes))
        return self.token_bytes[ragged(self.token_starts[ids], sizes)], ends[offsets]


def _distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows of a byte matrix exactly, eight bytes at a time."""
    words = cells.view(np.uint64)
    codes, seen = pd.factorize(words[:, 0])
    for k in range(1, words.shape[1]):
        more, others = pd.factorize(words[:, k])
        codes, seen = pd.factorize(codes.astype(np.int64) * len(others) + more)
    first = np.zeros(len(seen), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, cells[first]


_WORKER_TABLES: dict[str, _Tables] = {}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, as functions of columns.

    The vocabulary (``ranks``, a fixed table) is broadcast; texts stay where they are.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        ship_package(spark)
        self._key = f"{len(ranks)}-{hash(frozenset(ranks.items()))}"
        self._ranks = spark.sparkContext.broadcast(ranks)

    @property
    def worker_key(self) -> tuple:
        """What ``worker_tables`` takes, for tasks that call the codec themselves."""
        return self._key, self._ranks

    def encode(self, text: Column) -> Column:
        """Binary column: the ids of each text, four little-endian bytes each."""
        key, ranks = self._key, self._ranks

        def run(column: pa.Array) -> pa.Array:
            return _joined([_id_bytes(*worker_tables(key, ranks).encode(*piece)) for piece in pieces(column)])

        return column_function(run, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """Binary column: the bytes that the ids stand for. Null ids give no bytes."""
        key, ranks = self._key, self._ranks

        def run(column: pa.Array) -> pa.Array:
            return _joined([binary_column(*worker_tables(key, ranks).decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4))
                            for data, offsets in pieces(column)])

        return column_function(run, "binary")(ids)


def _joined(parts: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _id_bytes(ids: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return binary_column(ids.astype("<u4").view(np.uint8), firsts * 4)


def worker_tables(key: str, ranks) -> _Tables:
    """The tables of a broadcast vocabulary, built once in each Python worker."""
    if key not in _WORKER_TABLES:
        _WORKER_TABLES[key] = _Tables(ranks.value)
    return _WORKER_TABLES[key]
