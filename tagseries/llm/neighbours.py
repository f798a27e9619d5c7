"""Quality classifier: similarity-weighted votes of labelled neighbours.

A text is counted over a fixed set of terms: pairs of neighbouring bytes
(hashed), words that repeat the word before, and lines that repeat an earlier
line. A truncated singular value decomposition of labelled texts turns the
counts into short latent vectors. Every document is compared with every
labelled vector (exact cosines, in blocks), and its nearest neighbours vote
with their similarity as weight.

Only the labelled sample has a bound (``fit_rows``); every document is read
whole and scored. A null or empty text has no terms; it gets the share of
label 1 among labelled texts without terms, or among all labelled texts where
there is none without. Null labels don't take part. Without labelled rows every
score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.labelled import labelled_texts
from tagseries.llm.textbatch import column_function, flat, pieces
from tagseries.session import ship_package

PAIR_TERMS = 2048
TERMS = PAIR_TERMS + 2
#: Repeats are two terms against thousands of pairs; this brings them to the pairs' scale.
REPEAT_WEIGHT = 2.0
_BLOCK = 512
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**62, 256, dtype=np.int64)


def count_terms(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: square roots of the relative frequencies of its terms."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    if not len(text):
        return np.zeros((rows, TERMS), np.float32)
    row = np.repeat(np.arange(rows), sizes)
    code = (text[:-1].astype(np.uint32) << 8 | text[1:]) * np.uint32(2654435761) >> np.uint32(21)
    inside = row[:-1] == row[1:]
    pairs = np.bincount(row[:-1][inside] * PAIR_TERMS + code[inside], minlength=rows * PAIR_TERMS).reshape(rows, -1)
    repeats = np.stack([_repeated(text, row, rows, (text == 0x20) | (text - np.uint8(9) < 5), False),
                        _repeated(text, row, rows, text == 0x0A, True)], axis=1) * REPEAT_WEIGHT
    return np.sqrt(np.hstack([pairs / np.maximum(sizes, 1)[:, None], repeats])).astype(np.float32)


def _repeated(text: np.ndarray, row: np.ndarray, rows: int, cut: np.ndarray, anywhere: bool) -> np.ndarray:
    """The share of a text's parts between cuts that equal the part before, or ``anywhere`` earlier in the text."""
    begins = ~cut
    begins[1:] &= cut[:-1] | (row[1:] != row[:-1])
    places = np.arange(len(text))
    places -= np.maximum.accumulate(np.where(begins, places, 0))
    begins = np.flatnonzero(begins)
    if not len(begins):
        return np.zeros(rows)
    # a hash of bytes and their places: good enough for a frequency
    keys = np.add.reduceat(np.where(cut, 0, _BYTE_KEYS[text] * (2 * places + 1)), begins)
    owner = row[begins]
    order = np.lexsort((keys, owner)) if anywhere else np.arange(len(keys))
    same = (keys[order[1:]] == keys[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return np.bincount(owner[order[1:]][same], minlength=rows) / np.maximum(np.bincount(owner, minlength=rows), 1)


@dataclass
class NeighbourModel:
    """Latent axes of the terms, and the labelled vectors with their labels."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    without_terms: float
    neighbours: int
    sharpness: float

    def latent(self, terms: np.ndarray) -> np.ndarray:
        vectors = terms @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Label votes of the nearest labelled vectors, weighted by similarity; 0 to 1."""
        out = np.full(len(terms), self.without_terms)
        if not len(self.vectors):
            return out
        some = np.flatnonzero(terms.any(axis=1))
        k = min(self.neighbours, len(self.vectors))
        for at in range(0, len(some), _BLOCK):
            rows = some[at:at + _BLOCK]
            cosines = self.latent(terms[rows]) @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64) ** self.sharpness
            out[rows] = (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)
        return np.clip(out, 0.0, 1.0)


def _main_axes(terms: np.ndarray, weights: np.ndarray, dimensions: int, rounds: int = 40) -> np.ndarray:
    """The first right singular vectors of the weighted terms, by subspace iteration over blocks of rows.

    Nothing larger than a block of rows is made, so the fit takes little more memory than the terms themselves.
    """
    width = min(dimensions + 16, terms.shape[1])
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(terms.shape[1], width)))[0]
    for _ in range(rounds):
        turned = np.zeros_like(axes)
        for at in range(0, len(terms), _BLOCK):
            block = terms[at:at + _BLOCK] * weights
            turned += block.T @ (block @ axes)
        # in the order of their singular values
        axes = np.linalg.svd(turned, full_matrices=False)[0]
    return axes[:, :dimensions]


def fit_neighbours(terms: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15,
                   sharpness: float = 8.0) -> NeighbourModel:
    """Latent axes by truncated SVD of the labelled texts' terms, each weighted by how unevenly it is spread."""
    some = terms.any(axis=1)
    blank = labels[~some] if (~some).any() else labels
    share = float(blank.mean()) if len(blank) else 0.5
    labels = labels[some].astype(np.float64)
    if not len(labels):
        return NeighbourModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, share, neighbours, sharpness)
    if not some.all():
        terms = terms[some]
    weights = 1 / np.sqrt(terms.mean(axis=0, dtype=np.float64) + 1e-4)
    axes = (_main_axes(terms, weights, dimensions) * weights[:, None]).astype(np.float32)
    model = NeighbourModel(axes, np.zeros((0, 0), np.float32), labels, share, neighbours, sharpness)
    model.vectors = np.vstack([model.latent(terms[at:at + _BLOCK].astype(np.float32)) for at in range(0, len(terms), _BLOCK)])
    return model


def train_neighbours(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                     fit_rows: int = 4000) -> NeighbourModel:
    """Fit on at most ``fit_rows`` labelled texts (chosen by a hash of their key); only their term counts leave the executors."""
    ship_package(docs.sparkSession)

    def terms_of(column: pa.Array) -> pa.Array:
        rows = np.vstack([np.zeros((0, TERMS), np.float32)] + [count_terms(*piece) for piece in pieces(column)])
        return pa.array([row.tobytes() for row in rows.astype("<f2")], pa.binary())

    sample = labelled_texts(docs, labels, text, key, label, fit_rows)
    rows = sample.select("key", column_function(terms_of, "binary")(F.col("text")).alias("terms"), "label").toArrow()
    rows = rows.sort_by("key").combine_chunks()  # sums in the same order on every run
    terms = flat(rows.column("terms").combine_chunks())[0].view("<f2").reshape(-1, TERMS)
    return fit_neighbours(terms, rows.column("label").to_numpy().astype(np.float64))


def neighbour_score(docs: DataFrame, model: NeighbourModel, text: str = "text") -> Column:
    """The share (0 to 1) of label 1 among a text's nearest labelled neighbours, as a column over ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0)] + [shared.value.scores(count_terms(*piece)) for piece in pieces(column)]), pa.float64())

    return column_function(score, "double")(F.col(text))
