"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before kept and returns documents
with the same columns, whatever they are called; the last returns token ids.
``run`` writes every stage's result as Parquet under the session's shared folder
and reads it back. Given the folder of a run that stopped, it goes on with the
stage that wasn't finished.

Documents without text are rejected by the quality rules; an empty table gives
an empty result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.llm.mixing import mix_documents
from tagseries.llm.neighbours import neighbour_score, train_neighbours
from tagseries.llm.outliers import mark_outliers, text_statistics
from tagseries.llm.queries import codec, held_out, read
from tagseries.llm.simhash import drop_near_duplicates
from tagseries.session import new_run_dir
from tagseries.sinks.files import full_path, path_exists


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` in one column ``doc``, and ``columns`` beside it, so that names that a stage adds can't clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly bad."""
    model = train_neighbours(read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out("doc_id")))
    return packed(docs, "text").withColumn("score", neighbour_score(docs, model)).where("score >= 0.5").select("doc.*")


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed rules or stand far out of their language and source."""
    return mark_outliers(text_statistics(packed(docs, "text", "lang", "source")).drop("text")).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (four little-endian bytes each) of every document."""
    ids = docs.select("doc_id", "source", codec(spark).encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``.

    ``work`` takes the stages' results; stages that an earlier run finished there are read, not repeated.
    """
    work, docs = work or new_run_dir(spark, "corpus"), read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        attempts = (full_path(spark, f"{work}/{number}-{attempt}") for attempt in count())
        done = next(path for path in attempts if path_exists(f"{path}/_SUCCESS") or not path_exists(path))
        if not path_exists(done):
            stage(spark, docs, folder).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
