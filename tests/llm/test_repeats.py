"""Repeated passages against counting every string, with odd rows."""

import random
from collections import Counter

import numpy as np
import pytest

from tagseries.llm.repeats import joined_spans, remove_repeats, repeated_spans, repeated_strings


def _expected(texts, length):
    """(bytes, removed, runs, kept) of each text, by counting all strings."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_transform_equals_counting():
    rng = random.Random(5)
    for _ in range(300):
        length = rng.choice([1, 2, 3, 5, 9])
        segments = [bytes(rng.choice(b"\x00ab"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(1, 8))]
        copies = [rng.choice([1, 1, 1, 2]) for _ in segments]
        seen = Counter()
        for s, n in zip(segments, copies):
            for i in range(len(s) - length + 1):
                seen[s[i:i + length]] += n
        expected = [i + length <= len(s) and seen[s[i:i + length]] > 1 for s in segments for i in range(len(s))]
        found = repeated_strings(np.frombuffer(b"".join(segments), np.uint8), np.cumsum([0, *map(len, segments)]), np.array(copies), length)
        assert found.tolist() == expected


def _texts():
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choice("abcdéf") for _ in range(rng.randint(1, 9))) for _ in range(n))

    passages = [words(30) for _ in range(6)]
    texts = [words(rng.randint(1, 60)) + rng.choice(passages) + words(rng.randint(0, 40)) for _ in range(120)]
    edge = words(40)
    return texts + [None, "", "a" * 3000, "ab" * 500, "\x00" * 150, texts[0], texts[1], texts[1] + "x", edge[:100], "!" + edge[:100], edge[:99] + "?",
                    words(3000), "one line\n" * 200]


@pytest.mark.parametrize("group_bytes", [1 << 22, 0])
def test_removed_bytes_equal_counting(spark, group_bytes):
    """Both where a task transforms all segments of an anchor, and where anchors are too crowded for that."""
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = remove_repeats(docs, length=100, group_bytes=group_bytes)
    found = {r["doc_id"]: (r["cut"]["n_bytes"], r["cut"]["n_removed"], r["cut"]["n_spans"], bytes(r["cut"]["kept"])) for r in rows.collect()}
    assert [found[i] for i in range(len(texts))] == _expected(texts, 100)
    assert rows.columns == ["doc_id", "text", "spans", "cut"]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_spans_that_touch_become_one(spark):
    rows = [([(0, 5), (3, 8), (8, 9), (11, 12), (13, 20), (14, 21)],), ([(4, 6)],), ([],)]
    found = spark.createDataFrame(rows, "spans array<struct<begin:long,end:long>>").select(joined_spans("spans").alias("spans")).collect()
    assert [[tuple(s) for s in r["spans"]] for r in found] == [[(0, 9), (11, 12), (13, 21)], [(4, 6)], []]


def test_a_whole_copy_is_one_span(spark):
    """However many segments a text has, its copy sends a single span."""
    text = _texts()[-2].encode()
    texts = spark.createDataFrame([(b"a", text), (b"b", b"!" + text)], "node binary, text binary")
    assert {bytes(r["node"]): [tuple(s) for s in r["spans"]] for r in repeated_spans(texts, 100).collect()} == {b"a": [(0, len(text))], b"b": [(1, len(text) + 1)]}
