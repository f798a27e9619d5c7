"""Whole-table runs of the operators with standard parameters.

Each query reads ``<folder>/<table>.parquet`` and returns one row per document,
conversation or vector. Classifiers learn only from labels whose key hashes to
0 or 1 of three, so the rest can measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.llm.bpe import BytePairCodec, read_ranks
from tagseries.llm.chat import format_conversations, read_back
from tagseries.llm.embeddings import near_vectors
from tagseries.llm.licenses import license_findings
from tagseries.llm.merkle import folded, manifest, proof_digest, row_digest
from tagseries.llm.mixing import draw_mixture, source_targets, with_size
from tagseries.llm.neighbours import neighbour_score, train_neighbours
from tagseries.llm.outliers import STATISTICS, mark_outliers, text_statistics
from tagseries.llm.repeats import remove_repeats
from tagseries.llm.shards import write_training_order
from tagseries.llm.simhash import near_duplicates
from tagseries.llm.toxicity import toxicity_score, train_toxicity
from tagseries.llm.whitening import finite, identity_error, whiten
from tagseries.session import new_run_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = 50256
CHAT_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(key: str) -> Column:
    """Whether a row is kept from learning: a third of all keys, by checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; 0.7 or more is predicted toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read(spark, folder, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; 0.5 or more is predicted good."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_neighbours(docs, read(spark, folder, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), neighbour_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def codec(spark: SparkSession, tokenizers: str | None = None) -> BytePairCodec:
    """The multilingual vocabulary's codec; ``tokenizers`` defaults to the folder in TOKENIZER_DIR."""
    return BytePairCodec(spark, read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    bpe = codec(spark)
    ids = read(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document: labels, places by word position, and how freely it may be used."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", license_findings(docs).alias("found")).select("doc_id", "found.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of near copies (four bits or fewer apart)."""
    found = near_duplicates(read(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 or more, and its group."""
    return near_vectors(read(spark, folder, "embeddings"), cosine=0.95)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether rules and robust outlier tests keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    judged = mark_outliers(text_statistics(docs).drop("text"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sized = with_size(read(spark, folder, "documents")).select("doc_id", "source", "size", "slot").checkpoint()
    targets = source_targets(sized).checkpoint()
    drawn = draw_mixture(sized, targets).groupBy("slot", "size", "copies").agg(F.sum("words").alias("words"))
    taken = F.coalesce(F.expr("words div copies"), F.lit(0))
    docs = sized.join(drawn, ["slot", "size"], "left").select("doc_id", "source", "size", taken.alias("taken"))
    named = targets.withColumnRenamed("source", "from")
    return docs.join(named, docs["source"].eqNullSafe(named["from"])).select("doc_id", "size", "source_size", "target", "taken")


def chat_digests(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations, read turns and learned texts back from the output, and return digests of both."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], CHAT_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    read = read_back(format_conversations(conversations, definition), definition)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens in training order to binary files under the session's shared folder."""
    return write_training_order(read(spark, folder, "documents"), codec(spark), new_run_dir(spark, "tokens"), END_OF_TEXT)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every usable embedding along the first principal components of all, and its distance from their mean.

    Entries are whole numbers (1,024ths, moved up by 100,000), so sums and distances are exact.
    """
    entries = read(spark, folder, "embeddings").where(finite("embedding")).select("vec_id", F.transform(
        "embedding", lambda c: (F.floor(1024 * c.cast("double")) + 100000).cast("long")).alias("embedding"))
    rows = whiten(entries, components=components)
    differences = F.zip_with("vector", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s))
    squares = F.aggregate(differences, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    error = rows.agg(identity_error(rows, components)).first()[0]
    return (rows.select("vec_id", "n", squares.alias("deviation"), F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "along"))
            .select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "along.whitened", "along.explained", F.lit(error).alias("identity_error")))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle tree over all documents by language, with each document's proof checked against the root.

    Every seventh document, by checksum, is presented with one character too many in ``n_chars``, so its proof must fail.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    leaf = row_digest(*(F.col(c) for c in docs.columns))
    changed = row_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in docs.columns))
    rows = manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).alias("changed")), "leaf", "doc_id", "lang")
    shown = rows.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return shown.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes or more that occur more than once."""
    rows = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), length=400)
    return rows.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
