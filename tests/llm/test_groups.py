"""Near duplicates and source mixing, against brute force on small tables with odd rows."""

import random

import numpy as np
import xxhash

from tagseries.llm.embeddings import near_vectors
from tagseries.llm.mixing import draw_mixture, mix_documents, shuffled, source_targets, with_size
from tagseries.llm.simhash import drop_near_duplicates, fingerprint_of, near_duplicates, split_bits


def _groups(count, linked):
    root = list(range(count))
    for i in range(count):
        for j in range(i):
            if linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)] for _ in range(12)]
    texts = ["", None, "One", "one"] + [" ".join(w if rng.random() > 0.01 else "zz" for w in words) for words in base for _ in range(8)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = [fingerprint_of(t or "", 4) for t in texts]
    assert prints[:4] == [0, 0, *[np.uint64(xxhash.xxh64_intdigest(b"one", 42)).astype(np.int64)] * 2]
    expected = _groups(len(texts), lambda i, j: ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))
    assert near_duplicates(docs.limit(0)).collect() == []


def test_reaches_miss_no_pair():
    for rows in (100, 10**6, 10**10):
        parts = split_bits(rows, np.full((64, 64), rows / 4) + np.eye(64) * rows / 4, 4)
        assert sum(p.reach + 1 for p in parts) == 5


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    vectors = np.repeat(centres, 5, axis=0) + rng.normal(size=(150, 64)) * 0.12
    vectors[10] = vectors[11]
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    links, exact = sum(found[i]["n_links"] for i in range(150)), int(near.sum()) - 150
    assert 0.9 * exact <= links <= exact and found[10]["n_links"] >= 1


def test_near_vectors_of_every_length(spark):
    rng = np.random.default_rng(6)
    rows = [rng.normal(size=length) for length in [64] * 40 + [48] * 20 + [3]]
    rows += [rows[45], rows[45] * 2, rows[60], np.append(rows[0][:47], 0)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
    linked = {45: (2, 45), 61: (2, 45), 62: (2, 45), 60: (1, 60), 63: (1, 60)}
    assert found == {i: linked.get(i, (0, i)) for i in range(len(rows))}


def test_near_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(8)
    own, turn = rng.normal(size=(2, 1500, 64))
    own[:, 0] = turn[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    turn -= (turn * own).sum(axis=1, keepdims=True) * own
    turned = 0.85 * own + np.sqrt(1 - 0.85**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.vstack([own, turned]) + 1.5 * np.eye(64)[0])], "vec_id long, embedding array<double>")
    links = near_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert 0.9 * 3000 <= links <= 3000


def test_blocks_are_permuted_by_key(spark):
    for count in (1, 2, 3, 6, 7, 22, 1000):
        rows = spark.range(count).select(*(shuffled("id", f"{count}L", f"{key}L").alias(f"k{key}") for key in (1, 2))).collect()
        first, second = [r["k1"] for r in rows], [r["k2"] for r in rows]
        assert sorted(first) == sorted(second) == list(range(count))
        if count > 20:
            # neighbours are spread over the whole range: a third of it apart on average
            assert first != second and sum(abs(a - b) for a, b in zip(first, first[1:])) / count > count / 5


def test_every_shard_is_a_fair_sample_of_the_sources(spark):
    sizes = {"a": 3_000_000, "b": 1_500_000, None: 300_000}
    docs = [(source, 500, number) for number, source in enumerate(s for s, size in sizes.items() for _ in range(size // 500))]
    sized = spark.createDataFrame(docs, "source string, size long, number long").selectExpr("source", "size", "xxhash64(number) AS slot").checkpoint()
    targets = source_targets(sized).checkpoint()
    wanted = {r["source"]: r["target"] for r in targets.collect()}
    pieces = draw_mixture(sized, targets).join(sized, ["slot", "size"]).groupBy("shard", "source").sum("words").collect()
    shards, total = {r["shard"] for r in pieces}, sum(wanted.values())
    assert len(shards) > 4
    for source, target in wanted.items():
        shares = [r["sum(words)"] for r in pieces if r["source"] == source]
        assert abs(sum(shares) - target) <= 1 and len(shares) == len(shards)
        # five deviations of a fair draw of a shard's blocks, and the blocks that aren't full
        blocks, part = total / len(shards) / 4096, target / total
        assert all(abs(s - target / len(shards)) / 4096 < 5 * (blocks * part * (1 - part)) ** 0.5 + 2 for s in shares)


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 900)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    docs = spark.createDataFrame(rows + [rows[0]] * 5 + [(999, None, "a"), (998, "", None)], "doc_id long, text string, source string")
    sized = with_size(docs).checkpoint()
    targets = {r["source"]: r for r in source_targets(sized).collect()}
    total = sum(t["source_size"] for t in targets.values())
    assert abs(sum(t["target"] for t in targets.values()) - 1.5 * total) < 1e-6
    assert all(t["target"] <= 2 * t["source_size"] for t in targets.values())
    pieces = draw_mixture(sized, source_targets(sized))
    assert sum(r["words"] for r in pieces.collect()) == sum(round(t["target"]) for t in targets.values())
    first, second = (sorted(map(str, mix_documents(docs).collect())) for _ in range(2))
    assert first == second and mix_documents(docs).columns == docs.columns
    assert mix_documents(docs.limit(0)).collect() == []


def test_mixture_repeats_sources_as_often_as_targets_need(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3]) for i in range(90)], "doc_id long, text string, source string")
    sized = with_size(docs).checkpoint()
    targets = source_targets(sized, share=3.2, most=4.0).checkpoint()
    wanted = sum(round(r["target"]) for r in targets.collect())
    assert wanted > 3 * sized.agg({"size": "sum"}).first()[0]
    assert draw_mixture(sized, targets).agg({"words": "sum"}).first()[0] == wanted
