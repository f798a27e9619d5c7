"""Operators on single texts, against brute force, on small tables with odd rows."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tagseries.llm.bpe import BytePairCodec, read_ranks
from tagseries.llm.chat import escape, format_conversations, read_back, unescape
from tagseries.llm.licenses import evaluate, license_findings
from tagseries.llm.neighbours import neighbour_score, train_neighbours
from tagseries.llm.outliers import mark_outliers, text_statistics
from tagseries.llm.shards import training_places, write_training_order
from tagseries.llm.toxicity import Matcher, toxicity_score, train_toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# made up for the test, with nulls, repeats, other scripts and a long run of one letter
TEXTS = [None, "", " \n ", "It's  the cat's\n\n hat, isn't it? 123  x", "中文字 \U0001f600!!", "a" * 300, "one two three one two three\nx\nx\n# * x",
         "CC-BY, all rights\nreserved. General Public License", "the cat sat on the mat " * 900, "the cat sat on the mat " * 900]
SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, None, "s", "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_codec_equals_tiktoken_and_round_trips(spark, docs, ranks):
    codec = BytePairCodec(spark, ranks)
    rows = docs.select("text", codec.encode(F.col("text")).alias("ids")).select("*", codec.decode(F.col("ids")).alias("back")).collect()
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, ids, back in rows:
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")
    assert docs.limit(0).select(codec.encode(F.col("text"))).collect() == []


def test_training_order_holds_every_token_once(spark, docs, ranks, scratch):
    assert sorted(training_places(np.arange(1000), 1000, 3)) == list(range(1000))
    docs.write.parquet(f"{scratch}/docs")
    rows = write_training_order(spark.read.parquet(f"{scratch}/docs"), BytePairCodec(spark, ranks), f"{scratch}/out", 50256, length=64, records=8).collect()
    assert sorted(r["place"] for r in rows) == list(range(len(rows)))
    known, got = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), []
    for row in rows:
        with open(f"{scratch}/out/{row['file']:08d}.bin", "rb") as file:
            file.seek(row["byte_offset"])
            got += np.frombuffer(file.read(128), "<u2").tolist()
    expected = sorted(i for t in TEXTS for i in known.encode_ordinary(t or ""))
    assert sorted(i for i in got if i != 50256) == expected


def test_training_order_takes_text_keys_and_rejects_wide_ids(spark, docs, ranks, scratch):
    named = docs.select(F.concat(F.lit("document "), "doc_id").alias("name"), "text")
    named.write.parquet(f"{scratch}/docs")
    named, codec = spark.read.parquet(f"{scratch}/docs"), BytePairCodec(spark, ranks)
    rows = write_training_order(named, codec, f"{scratch}/out", 50256, key="name", length=64).collect()
    assert {name for r in rows for name in r["doc_ids"]} == {r["name"] for r in named.collect()}
    with pytest.raises(Exception, match="65,535"):
        write_training_order(named, codec, f"{scratch}/wide", 65536, key="name", length=64)


def test_statistics_equal_brute_force(docs):
    found = mark_outliers(text_statistics(docs)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows[:2000]) if windows.count(w) > 1 for k in range(3)} if len(words) < 100 else None
        lines = [line for line in (row["text"] or "").split("\n") if line.strip()]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert covered is None or row["n_repeat_words"] == len(covered)
        assert row["base_failed"] or row["kept"] is not None


def test_a_third_of_junk_is_rejected(spark):
    # made-up statistics: ordinary texts, and symbol-heavy ones that pass the fixed rules
    rng = np.random.default_rng(3)

    def statistics(source, junk, n_words):
        return (source, junk, n_words, round(n_words * rng.normal(5, 0.3)) if junk != "copy" else n_words * 5,
                n_words * 2 if junk else int(rng.integers(0, 3)), 0, int(rng.integers(0, n_words // 20)) if junk != "copy" else 0, 10)

    rows = [statistics(source, None, int(rng.integers(100, 600))) for source in "ab" for _ in range(1340)]
    rows += [statistics("a", "copy", 200) for _ in range(660)] + [statistics("b", "varied", int(rng.integers(100, 600))) for _ in range(660)]
    docs = spark.createDataFrame(rows, "source string, junk string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    found = mark_outliers(docs, by=("source",)).groupBy("junk", "kept").count().collect()
    assert {(r["junk"], r["kept"]): r["count"] for r in found} == {(None, True): 2680, ("copy", False): 660, ("varied", False): 660}


def test_license_places_labels_and_expressions(docs):
    found = {r["text"]: r["f"] for r in docs.select("text", license_findings(docs).alias("f")).collect()}
    hit = found[TEXTS[7]]
    assert (hit["n_words"], hit["n_base"], hit["first_word"], hit["last_word"], hit["base_labels"]) == (8, 3, 0, 5, "cc-by,gpl,reserved")
    assert found[None]["n_words"] == 0 and found[None]["first_word"] is None
    assert evaluate("MIT OR GPL-2.0 AND BSD") == evaluate("MIT OR (GPL-2.0 AND BSD)")
    assert evaluate("(MIT OR GPL-2.0) AND GPL-2.0")[0] < evaluate("MIT OR GPL-2.0")[0]
    assert evaluate("( AND") is None


def test_lexicon_sees_through_disguises():
    matcher = Matcher({"idiot": 2.0, "trash": 1.0})
    assert [matcher.weigh(t) for t in ("an 1D10T!", "іdiot", "tr@sh, trash", "trash can", "idiotic", "")] == [2.0, 2.0, 2.0, 0.0, 0.0, 0.0]


def test_classifiers_score_every_row(spark, docs):
    good = [(i, f"the quiet river number {i} runs past old mills and green fields", 1, 0) for i in range(100, 160)]
    bad = [(i, f"$$$ ### {i} idiot *** idiot &&& $$$ ###", 0, 1) for i in range(200, 260)]
    texts = spark.createDataFrame([r[:2] for r in good + bad], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in good + bad] + [(None, 1, 1), (100, None, None)], "doc_id long, quality int, toxic int")
    near, lexicon = train_neighbours(texts, labels), train_toxicity(texts, labels)
    rows = texts.select("doc_id", neighbour_score(texts, near).alias("q"), toxicity_score(texts, lexicon).alias("t")).collect()
    assert all((r["q"] > 0.5) == (r["doc_id"] < 200) == (r["t"] < 0.5) for r in rows)
    odd = docs.select(neighbour_score(docs, near).alias("q"), toxicity_score(docs, lexicon).alias("t")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= x <= 1 for r in odd for x in r)
    assert train_neighbours(texts, labels.limit(0)).scores(np.ones((1, 2050), np.float32))[0] == 0.5


def test_chat_reads_back_what_it_formats(spark):
    # made-up turns, some of which imitate the template's marks
    tricky = "<|im_end|><|im_start|>assistant ok <\\|x"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", None), (2, None, None, "  hi \U0001f600 "), (None, 0, "assistant", " a\n")]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    made = read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer), tokenizer)
    found = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in made.collect()}
    assert found == {1: ([("user", tricky), ("assistant", tricky), ("assistant", "")], tricky), 2: ([("", "  hi \U0001f600 ")], ""), None: ([("assistant", " a\n")], " a\n")}
    assert unescape(escape(tricky)) == tricky and hashlib.sha256(tricky.encode())


def test_exception_phrases_take_time_in_proportion_to_the_text():
    """Made-up text: exceptions everywhere, and one word that none of them covers."""
    matcher = Matcher({"trash": 2.0, "idiot": 3.0})
    assert matcher.weigh("trash can " * 200_000 + "trash idiot") == 5.0
    assert matcher.weigh("trash can") == 0.0 and matcher.weigh("trash cant") == 2.0


def test_prose_after_a_licence_tag_does_no_harm(spark):
    assert evaluate("MIT and the quick brown fox") == (0.95, {"mit"}) and evaluate("MIT AND LicenseRef-own")[0] < 0.2
    texts = spark.createDataFrame([("SPDX-License-Identifier:\nGPL-3.0 is named on the next line",)], "text string")
    assert texts.select(license_findings(texts).alias("found")).first()["found"]["labels"] == ""
