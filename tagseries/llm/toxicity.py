"""Toxicity: a weighted lexicon, matched in folded text by Aho-Corasick.

Folding lower-cases, maps look-alike letters of other scripts to Latin ones,
undoes digits and symbols put for letters (``1d10t``, ``tr@sh``) and turns
everything else into blanks. The lexicon starts from a short list of insults
and gains the words that set labelled toxic texts apart. A match inside an
exception phrase (``trash can``) doesn't count. The summed weights and their
share of the text's length make the score, by a logistic curve fitted on
labelled texts with lexicons that hadn't seen them.

A null or empty text has no match and gets the curve's lowest score.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.labelled import labelled_texts
from tagseries.llm.textbatch import column_function
from tagseries.session import ship_package

#: Insults that count before anything is learned.
INSULTS = ("idiot", "moron", "stupid", "imbecile", "scum", "trash", "loser", "clown", "pathetic", "worthless", "disgusting",
           "dumbass", "idiote", "salaud", "connard", "abruti", "vollidiot", "arschloch", "abschaum", "estúpido", "imbécil")
INSULT_WEIGHT = 3.0
#: Harmless phrases that hold a lexicon word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "scum line")
# Letters of other scripts that look like Latin ones
LOOK_ALIKES = dict(zip("аеорсхукмнтвіјѕԁɡαορτυικεν", "aeopcxykmhtbijsdgaoptuikev"))
# Digits put for letters; l, i and 1 count as one letter
DIGITS = dict(zip("0134578", "oieastb"))
_IN_WORD = re.compile(r"(?<=[^\W_])[@$!|](?=[^\W_])")
_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}


class _Folding(dict):
    """What each character folds to, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            c = chr(code - 0xFEE0)
        c = c.lower()
        c = LOOK_ALIKES.get(c, DIGITS.get(c, c))
        self[code] = folded = ("i" if c == "l" else c) if c.isalnum() else " "
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text with blanks around it and letters in their plain forms."""
    if "@" in text or "$" in text or "!" in text or "|" in text:
        text = _IN_WORD.sub(lambda m: _SYMBOLS[m[0]], text)
    return f" {text.translate(_FOLDING)} "


class Matcher:
    """Sums the weights of a lexicon's phrases in a text."""

    def __init__(self, weights: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS):
        self.found = ahocorasick.Automaton()
        for phrase, weight in weights.items():
            self.found.add_word(fold(phrase), (len(fold(phrase)), weight))
        for phrase in exceptions:
            self.found.add_word(fold(phrase), (len(fold(phrase)), None))
        self.found.make_automaton()

    def weigh(self, text: str) -> float:
        hits = [(end - size, end, weight) for end, (size, weight) in self.found.iter(fold(text))]
        spared = sorted((start, end) for start, end, weight in hits if weight is None)
        starts, reach = [start for start, _ in spared], list(accumulate((end for _, end in spared), max))

        def inside(start: int, end: int) -> bool:
            """Whether an exception that starts no later reaches as far."""
            before = bisect_right(starts, start)
            return before > 0 and reach[before - 1] >= end

        return sum(w for start, end, w in hits if w is not None and not inside(start, end))


@dataclass
class ToxicityModel:
    """Phrase weights, and the curve (intercept, total, density) that turns them into a score."""

    weights: dict[str, float]
    curve: tuple[float, float, float]


def _total(weights: dict[str, float], docs: DataFrame, text: str) -> Column:
    ship_package(docs.sparkSession)
    shared, made = docs.sparkSession.sparkContext.broadcast(weights), []

    def weigh(column: pa.Array) -> pa.Array:
        if not made:
            made.append(Matcher(shared.value))
        return pa.array([made[0].weigh(t.as_py()) if t.is_valid else 0.0 for t in column], pa.float64())

    return column_function(weigh, "double")(F.col(text))


def _features(total: Column, text: str) -> tuple[Column, Column]:
    return F.log1p(total), F.log1p(1000 * total / (F.length(F.coalesce(F.col(text), F.lit(""))) + 100))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """How toxic each text is, 0 to 1, as a column over ``docs``."""
    total, (base, by_total, by_density) = _total(model.weights, docs, text), model.curve
    return F.transform(F.array(total), lambda t: 1 / (1 + F.exp(-(
        base + by_total * _features(t, text)[0] + by_density * _features(t, text)[1]))))[0]


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   fit_rows: int = 20000) -> ToxicityModel:
    """Learn phrase weights and the curve from at most ``fit_rows`` labelled texts.

    Only these texts bound the lexicon: every word that sets toxic ones apart is in it.
    A word's weight is the lower confidence bound of its log odds between toxic
    and other texts. Near copies among the labelled texts count once.
    """
    ship_package(docs.sparkSession)
    folded = column_function(lambda column: pa.array([fold(t.as_py()) for t in column], pa.string()), "string")
    sample = labelled_texts(docs, labels, text, key, label, fit_rows)
    words = F.filter(F.split(folded(F.col("text")), " "), lambda w: w != "")
    sample = sample.select("key", "text", F.col("label").cast("int").alias("label"), words.alias("words"))
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, 5)))
    sample = (sample.withColumn("sketch", F.array_min(shingles)).groupBy("sketch")
              .agg(F.min_by(F.struct("text", "label", "words"), F.struct("key", F.xxhash64("text"))).alias("one"))
              .select("one.*", F.pmod("sketch", F.lit(2)).cast("int").alias("half")).checkpoint())

    def count(*when) -> Column:
        return F.count_if((F.col("label") == when[0]) & (F.col("half") == when[1]))

    sizes = sample.agg(*(count(x, h).alias(f"n{x}{h}") for x in (0, 1) for h in (0, 1))).first()
    odds = {}
    for name, halves in (("weight0", (0,)), ("weight1", (1,)), ("weight", (0, 1))):
        toxic, other = (sum((F.col(f"n{x}{h}") for h in halves), F.lit(0.5)) for x in (1, 0))
        n_toxic, n_other = (sum(sizes[f"n{x}{h}"] for h in halves) + 1 for x in (1, 0))
        odds[name] = F.log(toxic / n_toxic) - F.log(other / n_other) - F.sqrt(1 / toxic + 1 / other)
    learned = (sample.select("label", "half", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
               .agg(*(count(x, h).alias(f"n{x}{h}") for x in (0, 1) for h in (0, 1)))
               .where("n10 + n11 >= 3").withColumns(odds).where("weight > 1 or weight0 > 1 or weight1 > 1")
               .orderBy("word").collect())

    def lexicon(name: str) -> dict[str, float]:
        return {w: INSULT_WEIGHT for w in INSULTS} | {r["word"]: r[name] for r in learned if r[name] > 1}

    # each half is weighed with what the other half taught
    rows = []
    for half in (0, 1):
        part = sample.where(F.col("half") == half).select("text", "label", _total(lexicon(f"weight{1 - half}"), docs, "text").alias("total"))
        rows += part.select("label", *(x.alias(n) for x, n in zip(_features(F.col("total"), "text"), ("x", "y")))).collect()
    return ToxicityModel(lexicon("weight"), _fit_curve(np.array([[1, r["x"], r["y"], r["label"]] for r in rows], float).reshape(-1, 4)))


def _fit_curve(rows: np.ndarray, steps: int = 30, ridge: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, drawn towards a curve that suits the insults alone."""
    inputs, labels = rows[:, :3], rows[:, 3]
    prior = np.array([-4.0, 1.5, 1.5])
    curve = prior.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (chance - labels) + ridge * (curve - prior)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(3)
        curve = curve - np.linalg.solve(bend, slope)
    return tuple(map(float, curve))
