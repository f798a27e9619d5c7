"""License scan: notice phrases and identifier tags, found in one pass by Aho-Corasick.

A text is reduced to its words (a-z lower-cased, digits and all non-ASCII
characters), so phrases match across any punctuation or line break. Identifier
tags carry an expression (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``)
that a shunting-yard parser evaluates: ``and`` takes the stricter side, ``or``
the freer one, ``with`` an exception that loosens its licence.

A null or empty text has no words and no labels; texts that state no licence
get ``NOTHING_STATED`` as their score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.textbatch import column_function
from tagseries.session import ship_package

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices.
NOTICES = {
    "apache license": "apache", "licensed under the apache": "apache", "mit license": "mit",
    "permission is hereby granted free of charge": "mit", "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd", "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "creative commons attribution": "cc-by", "public domain": "public-domain", "cc0": "public-domain",
    "creative commons zero": "public-domain", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd",
    "isc license": "isc", "eclipse public license": "epl",
}
TAG = "spdx license identifier"
#: How freely a text may be used: 1 for any use, 0 for none.
FREEDOM = {
    "public-domain": 1.0, "mit": 0.95, "bsd": 0.95, "isc": 0.95, "apache": 0.9, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6,
    "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_LICENCE = 0.1
NOTHING_STATED = 0.5
EXCEPTION_BONUS = 0.2
#: Starts of identifiers, the more special ones first.
IDENTIFIERS = {
    "cc0": "public-domain", "unlicense": "public-domain", "mit": "mit", "bsd": "bsd", "0bsd": "bsd", "isc": "isc", "apache": "apache", "mpl": "mpl",
    "epl": "epl", "lgpl": "lgpl", "agpl": "agpl", "gpl": "gpl", "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by",
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_TAGGED = re.compile(r"spdx[\W_]+license[\W_]+identifier[ \t:]*([^\n]*)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")


class Finding(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


def label_of(identifier: str) -> str | None:
    return next((label for start, label in IDENTIFIERS.items() if identifier.lower().startswith(start)), None)


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom and labels of a licence expression; None where no expression stands.

    The longest well-formed beginning counts, so text after the expression does no harm. After ``and``
    and ``or`` only known licences and ``LicenseRef-`` names continue it.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"and": min, "or": max, "with": lambda a, _: min(1.0, a + EXCEPTION_BONUS)}[operator](left, right))

    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if operand_next and word == "(":
            waiting.append("(")
        elif operand_next and word != ")" and word not in _PRECEDENCE:
            if waiting and waiting[-1] in ("and", "or") and not label_of(word) and not word.startswith("licenseref-"):
                break  # prose that goes on after the expression
            if not (waiting and waiting[-1] == "with") and (label := label_of(word)):
                labels.add(label)
            values.append(FREEDOM.get(label_of(word), UNKNOWN_LICENCE))
            operand_next = False
        elif not operand_next and word in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if not values:
        return None
    if operand_next:  # an operator or bracket that nothing follows
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1], labels


class Scanner:
    def __init__(self) -> None:
        self.found = ahocorasick.Automaton()
        for phrase in {**BASE_PHRASES, **NOTICES, TAG: None}:
            self.found.add_word(f" {phrase} ", phrase)
        self.found.make_automaton()

    def scan(self, text: str) -> Finding:
        words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
        plain = b" ".join((b"", *words, b"")).decode("utf-8", "surrogatepass")
        base, labels, starts = set(), set(), []
        at = before = 0
        tagged = False
        for end, phrase in self.found.iter(plain):
            if phrase in BASE_PHRASES:
                start = end - len(phrase) - 1
                # words before a place: blanks up to it; ends only grow, starts may step back a little
                before, at = (before + plain.count(" ", at, start), start) if start >= at else (plain.count(" ", 0, start), start)
                starts.append(before)
                base.add(BASE_PHRASES[phrase])
            elif phrase == TAG:
                tagged = True
            else:
                labels.add(NOTICES[phrase])
        labels |= base
        stated = [FREEDOM[label] for label in labels]
        for tag in _TAGGED.finditer(text) if tagged else ():
            if value := evaluate(tag[1]):
                stated.append(value[0])
                labels |= value[1]
        return Finding(len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                       ",".join(sorted(labels)), min(stated, default=NOTHING_STATED))


def license_findings(docs: DataFrame, text: str = "text") -> Column:
    """A struct for each text: words, base places (first and last by word position), labels and score."""
    ship_package(docs.sparkSession)
    scanner: list[Scanner] = []

    def scan(column: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(Scanner())
        found = [scanner[0].scan(t.as_py() or "") for t in column]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
        columns = list(zip(*found)) or [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(Finding._fields))

    return column_function(scan, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")(F.col(text))
