"""The corpus pipeline's stages: what they keep, the documents' own columns, and going on after a stop."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

OWN = {"size": "long", "slot": "string", "shard": "int", "place": "string", "n_words": "long", "distance": "double", "kept": "string", "score": "string", "doc": "string"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain documents, exact copies, a document of symbols, odd rows, and columns named like those that stages add."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(80, 160))) for _ in range(150)]
    texts += texts[:5] + [None, "", "# $ % " * 90]
    own = (7, "s", 1, "p", 3, 0.5, "k", "c", "d")
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), *own) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"{name} {kind}" for name, kind in OWN.items())).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 155), 0) for i in range(0, 158, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_documents_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        rows = docs.collect()
        assert docs.columns == list(given[0].asDict()) and all(r == given[r["doc_id"]] for r in rows)
        sizes.append(len(rows))
    assert sizes[2] >= 140 and sizes[3] <= sizes[2] - 4 and sizes[4] > sizes[3]


def test_run_goes_on_where_it_stopped(spark, folder, scratch, monkeypatch):
    calls = []

    def stage(name, fails=False):
        def apply(spark, docs, folder):
            calls.append(name)
            return docs.select(F.raise_error(F.lit(name)).alias("doc_id") if fails else "doc_id")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True)])
    with pytest.raises(Exception, match="two"):
        corpus_pipeline.run(spark, folder, f"{scratch}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two")])
    assert corpus_pipeline.run(spark, folder, f"{scratch}/run").count() == 158 and calls == ["one", "two", "two"]


def test_pipeline_on_an_empty_table(spark, folder, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
