"""Chat formatting: whole conversations as token ids, with a loss mask over assistant texts.

A conversation is rendered once, with the place of every assistant text noted,
and encoded once with offsets; binary search between the two sorted lists finds
the tokens of each text. Turns are marked with control tokens that no text can
hold: ``<|`` in a role or text gets a backslash, which reading back removes.

Turns are ordered by number (nulls first), then role and text. Null roles and
texts count as empty; rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagseries.llm.textbatch import column_function
from tagseries.session import ship_package

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """The text with one more backslash in everything that could be read as a control string."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where its assistant texts stand, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return ((unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted))


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, with the control tokens added."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, TEXT, END])
    return tokenizer


def encode(tokenizer: Tokenizer, formatted: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, and for each whether it belongs to one of the spans."""
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
    mask = np.zeros(len(starts), np.uint8)
    for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
        mask[first:last] = 1
    return np.array(encoding.ids, "<u4"), mask


def read_learned(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> Iterator[str]:
    """The texts under the mask, read back from their tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]).astype(np.int8)))
    for first, last in edges.reshape(-1, 2):
        yield unescape(tokenizer.decode(ids[first:last].tolist(), skip_special_tokens=False))


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """(conv_id, formatted, ids, loss_mask) for every conversation of ``conversations(conv_id, turn, role, text)``.

    ``ids`` holds four little-endian bytes a token and ``loss_mask`` one byte, 1 where the loss
    counts. ``tokenizer_json`` is the tokenizer's definition, a fixed file's content.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    shared, loaded = spark.sparkContext.broadcast(tokenizer_json), []
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(load_tokenizer(shared.value))
        out = {"formatted": [], "ids": [], "loss_mask": []}
        for turns in column:
            formatted, spans = render([(t["role"].as_py(), t["text"].as_py()) for t in turns])
            ids, mask = encode(loaded[0], formatted, spans)
            for name, value in zip(out, (formatted, ids.tobytes(), mask.tobytes())):
                out[name].append(value)
        return pa.StructArray.from_arrays([pa.array(v, pa.string() if k == "formatted" else pa.binary()) for k, v in out.items()], list(out))

    made = column_function(run, "formatted string, ids binary, loss_mask binary")
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", made(F.col("turns")).alias("made")).select("conv_id", "made.*"))


def read_back(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """(conv_id, turns, learned): the turns and the assistant texts, read from ``format_conversations``' output alone."""
    spark = formatted.sparkSession
    ship_package(spark)
    shared, loaded = spark.sparkContext.broadcast(tokenizer_json), []

    def run(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(load_tokenizer(shared.value))
        turns, learned = [], []
        for text, ids, mask in zip(*(column.field(k) for k in range(3))):
            turns.append([{"role": r, "text": t} for r, t in read_turns(text.as_py())])
            learned.append("".join(read_learned(loaded[0], np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(mask.as_py(), np.uint8))))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(learned, pa.string())], ["turns", "learned"])

    made = column_function(run, "turns array<struct<role:string,text:string>>, learned string")
    return formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            made(F.struct("formatted", "ids", "loss_mask")).alias("read")).select("conv_id", "formatted_chars", "read.*")
