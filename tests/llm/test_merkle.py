"""The Merkle manifest against a plain computation, with null groups, repeated rows and clashing columns."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tagseries.llm.merkle import folded, manifest, row_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fan_out):
    """The root of a list of digests, and each one's siblings (before, after) on the way there."""
    paths, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fan_out)
        for start in runs:
            run = nodes[start:start + fan_out]
            for k in range(len(run)):
                for leaf in leaves[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, leaves = [_hash(*nodes[s:s + fan_out]) for s in runs], [sum(leaves[s:s + fan_out], []) for s in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_plain_trees(spark, fan_out):
    rng = random.Random(fan_out)
    rows = [(i, rng.choice(["en", "en", "en", "de", None, "é"]), rng.choice(["", None, "text"]), "own") for i in range(43)]
    rows += [(99, "alone", "x" * 100_000, "own"), rows[3], (None, "en", "no key", "own")]

    def framed(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = [[r for r in rows if r[1] == lang] for lang in (None, "alone", "de", "en", "é")]
    subroots, expected = [], []
    for number, group in enumerate(groups):
        leaves = [_hash(*map(framed, r[:3])) for r in group]
        order = sorted(range(len(group)), key=lambda i: (group[i][0] is not None, group[i][0] or 0, leaves[i]))
        top, paths = _tree([leaves[i] for i in order], fan_out)
        subroots.append(top)
        expected += [(group[i][0], leaves[i], top, path, number) for i, path in zip(order, paths)]
    root, upper = _tree(subroots, fan_out)

    docs = spark.createDataFrame(rows, "id long, lang string, text string, path string")
    docs = docs.withColumn("leaf", row_digest(F.col("id"), F.col("lang"), F.col("text")))
    found = manifest(docs, "leaf", "id", "lang", fan_out).withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()
    assert {(r["root"], r["again"]) for r in found} == {(root, root)}
    assert (sorted((str(r["id"]), r["leaf"], r["subroot"], [tuple(level) for level in r["path"]]) for r in found)
            == sorted((str(i), leaf, top, path + upper[number]) for i, leaf, top, path, number in expected))


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest(docs, "leaf", "id", "lang").collect() == []
