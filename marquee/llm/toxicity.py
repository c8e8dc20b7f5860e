"""Toxic documents by a linear classifier over character n-grams scaled by naive Bayes.

Each n-gram a text contains counts once, whatever its length.  Its value is
the log ratio of how often toxic and other training documents hold it, so an
n-gram that says nothing is worth nothing from the start, and a logistic
regression then weighs these values against each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marquee.llm.texts import labelled_sample, map_texts

ORDERS = (4, 5, 6)           # bytes of an n-gram; white space counts as one space
BUCKET_BITS = 20
SMOOTHING = 1.0              # documents that every n-gram is taken to have been in beforehand
LEAST_DEVIATION = 4.0        # standard deviations from an even spread that make an n-gram a feature
MOST_FEATURES = 4096         # the strongest are kept
PASSES = 200
STEP = 0.05
DECAY = 1.0
ODD = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Hash buckets of all n-grams of a text with a space before and after it, with repeats."""
    words = b" ".join((text or b"").lower().split())
    units = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint64)
    found, code = [], np.zeros(len(units), np.uint64)
    for size in range(1, max(ORDERS) + 1):
        if len(units) < size:
            break
        code = (code[:len(units) - size + 1] << np.uint64(8)) | units[size - 1:]
        if size in ORDERS:
            found.append(((code + np.uint64(size)) * ODD) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)


@dataclass
class ToxicityModel:
    """The feature of each n-gram bucket (0: none), each feature's weight, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Chance, 0 to 1, that each text is toxic; a text without features gets the bias alone."""
        sums = []
        for text in texts:
            held = self.features[ngram_buckets(text)]
            sums.append(self.weights[np.unique(held[held > 0])].sum())
        return sigmoid(np.array(sums, np.float64) + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[bytes | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts; without both classes every text scores as the one class's share."""
    toxic, size = np.asarray(toxic, np.float64), 1 << BUCKET_BITS
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    held = [np.unique(ngram_buckets(text)) for text in texts]
    everywhere, with_toxic = np.zeros(size, np.int32), np.zeros(size, np.int32)
    for buckets, is_toxic in zip(held, toxic):
        everywhere[buckets] += 1
        with_toxic[buckets] += int(is_toxic)
    deviation = np.abs(with_toxic - share * everywhere) / np.sqrt(share * (1 - share) * everywhere + 1e-9)
    strongest = np.argsort(-deviation, kind="stable")[:MOST_FEATURES]
    strongest = strongest[deviation[strongest] >= LEAST_DEVIATION]
    features = np.zeros(size, np.int16)
    features[strongest] = np.arange(1, len(strongest) + 1)
    ratio = np.zeros(len(strongest) + 1)
    ratio[1:] = np.log((with_toxic[strongest] + SMOOTHING * share)
                       / (everywhere[strongest] - with_toxic[strongest] + SMOOTHING * (1 - share))) - prior

    held = [known[known > 0] for known in (features[buckets] for buckets in held)]
    rows = np.repeat(np.arange(len(held)), [len(x) for x in held])
    held = np.concatenate([np.zeros(0, np.int16), *held])
    weight, bias = np.zeros(len(ratio)), prior
    slope_mean, slope_square = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for turn in range(1, PASSES + 1):   # Adam over all rows at once
        error = sigmoid(np.bincount(rows, (weight * ratio)[held], len(toxic)) + bias) - toxic
        slope = np.append(np.bincount(held, error[rows], len(ratio)) * ratio + DECAY * weight, error.sum())
        slope_mean += 0.1 * (slope - slope_mean)
        slope_square += 0.01 * (slope ** 2 - slope_square)
        move = STEP * slope_mean / (1 - 0.9 ** turn) / (np.sqrt(slope_square / (1 - 0.99 ** turn)) + 1e-9)
        weight, bias = weight - move[:-1], bias - float(move[-1])
    return ToxicityModel(features, weight * ratio, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   per_class: int = 2000, longest: int = 20_000, carried: tuple[str, ...] = (),
                   score_col: str = "score") -> DataFrame:
    """(id_col, ``carried`` columns, score) for every document: the chance, 0 to 1, that it is toxic.

    ``labels`` (id_col, label 0 or 1) names the documents to learn from; at
    most about ``per_class`` of each class, none over ``longest`` characters,
    are used.  Scoring reads whole texts and nothing but the text.  A null,
    empty or one-letter text has no n-grams and gets the model's bias.
    """
    texts, toxic = labelled_sample(docs, labels, per_class, longest, id_col, text_col)
    model = train(texts, np.array(toxic, np.float64))
    return map_texts(docs, id_col, text_col, lambda batch: [model.scores(batch)],
                     f"{score_col} double", carried)
