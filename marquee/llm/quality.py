"""Document quality by a factorisation machine over words, structure and metadata.

Every pair of features has a weight of its own, kept as the product of two
short vectors.  The sum over all pairs then takes time linear in the number of
features: half the squared sum of the vectors minus half the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marquee.llm.texts import labelled_sample, map_texts
from marquee.llm.toxicity import sigmoid

WORD_BUCKETS = 1 << 15
RANK = 8
PASSES = 50
STEP = 0.05
DECAY = 0.1
KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz",
         "digits": b"0123456789", "stops": b".,;:'!?", "signs": b"#$%&*+-/<=>@[]^_{|}~\\", "breaks": b"\n",
         "beyond_ascii": bytes(range(128, 256))}
MEASURES = len(KINDS) + 6


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each distinct word, structure and length measures) of a UTF-8 text."""
    words, lines = text.split(), text.split(b"\n")
    distinct = set(words)
    buckets = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    spread = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [spread[list(kind)].sum() / max(1, len(text)) for kind in KINDS.values()]
    return buckets, np.array([
        *shares, len(distinct) / max(1, len(words)), len(set(lines)) / len(lines), spread.max() / max(1, len(text)),
        np.log1p(len(text)), np.log1p(len(words)), len(text) / max(1, len(words)) / 10])


def pair_sums(vectors: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sum over all feature pairs, summed vectors) of each row; rows begin at ``starts``."""
    scaled = vectors * values[:, None]
    sums = np.add.reduceat(scaled, starts)
    return 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1), sums


@dataclass
class QualityModel:
    """Bias, a weight and a vector for each feature: word buckets first, then the measures."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def row(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """(features, values): words share a length of 1, measures are standardised."""
        buckets, measures = describe(text or b"")
        values = np.clip((measures - self.centre) / self.spread, -4, 4)
        return (np.concatenate([buckets, WORD_BUCKETS + np.arange(MEASURES)]),
                np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(1, len(buckets)))), values]))

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Chance, 0 to 1, that each text is good."""
        sums, start = [], np.zeros(1, np.int64)
        for features, values in map(self.row, texts):
            pairs, _ = pair_sums(self.vectors[features], values, start)
            sums.append(self.bias + self.weights[features] @ values + pairs[0])
        return sigmoid(np.array(sums, np.float64))


def train(texts: list[bytes | None], good: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on labelled texts; without any, every text scores 0.5."""
    good, size = np.asarray(good, np.float64), WORD_BUCKETS + MEASURES
    vectors = np.random.default_rng(seed).normal(0, 0.05, (size, RANK))
    model = QualityModel(0.0, np.zeros(size), vectors, np.zeros(MEASURES), np.ones(MEASURES))
    if not len(good):
        return QualityModel(0.0, model.weights, vectors * 0, model.centre, model.spread)
    measures = np.array([describe(text or b"")[1] for text in texts])
    model.centre, model.spread = measures.mean(axis=0), measures.std(axis=0) + 1e-6
    table = [model.row(text) for text in texts]
    lengths = np.array([len(features) for features, _ in table])
    features, values = (np.concatenate(x) for x in zip(*table))
    rows, starts = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    by_feature = np.argsort(features, kind="stable")
    used, firsts = np.unique(features[by_feature], return_index=True)
    weights = np.zeros((size, 1 + RANK))
    weights[:, 1:] = vectors
    mean, square, bias_mean = np.zeros((len(used), 1 + RANK)), np.zeros((len(used), 1 + RANK)), 0.0
    for turn in range(1, PASSES + 1):   # Adam over all rows at once
        pairs, sums = pair_sums(weights[features, 1:], values, starts)
        linear = np.add.reduceat(weights[features, 0] * values, starts)
        error = sigmoid(model.bias + linear + pairs) - good
        pull = (error[rows] * values)[:, None]
        slope = np.hstack([pull, pull * (sums[rows] - weights[features, 1:] * values[:, None])])
        slope = np.add.reduceat(slope[by_feature], firsts) + DECAY * weights[used]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        weights[used] -= STEP * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-9)
        bias_mean += 0.1 * (error.mean() - bias_mean)
        model.bias -= float(bias_mean)
    model.weights, model.vectors = weights[:, 0], weights[:, 1:]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  per_class: int = 600, longest: int = 20_000) -> DataFrame:
    """(id_col, score) for every document: the chance, 0 to 1, that its quality is good.

    ``labels`` (id_col, label 0 or 1) names the documents to learn from; at
    most about ``per_class`` of each class, none over ``longest`` characters,
    are used.  A score depends on the whole text and its length alone.  A null
    text scores as an empty one.
    """
    texts, good = labelled_sample(docs, labels, per_class, longest, id_col, text_col)
    model = train(texts, np.array(good, np.float64))
    return map_texts(docs, id_col, text_col, lambda batch: [model.scores(batch)], "score double")
