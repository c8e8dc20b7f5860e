"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length, each filter
reports its strongest answer in the window, and a softmax turns the answers
into languages.  A document gets the mean over all of its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import labelled_sample, map_texts

WINDOW = 256                 # bytes; the last window of a text is filled up with zeros
WIDTHS = (2, 3, 4)
FILTERS = 8                  # of each width
WINDOWS_AT_ONCE = 64
UNKNOWN = "und"
TRAINING_WINDOWS = 6         # of each training text
PASSES = 15
BATCH = 64
STEP = 0.01


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in rows of ``WINDOW`` bytes, A-Z in lower case, white space runs as one space."""
    packed = b" ".join(text.lower().split())
    rows = max(1, -(-len(packed) // WINDOW))
    return np.frombuffer(packed.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def byte_pairs(windows: np.ndarray) -> np.ndarray:
    """Each byte joined with its successor, two places past the window included."""
    padded = np.pad(windows, ((0, 0), (0, 3))).astype(np.uint16)
    return (padded[:, :-1] << 8) | padded[:, 1:]


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None
                           or any(map(str.isalpha, text.decode("utf-8", "replace"))))


@dataclass
class LanguageModel:
    """``taps[j, byte]`` is what a byte at place j adds to every filter; narrow filters have zeros at the end."""

    languages: list
    taps: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def answers(self, windows: np.ndarray) -> np.ndarray:
        """What every filter says at every place of every window."""
        padded = np.pad(windows, ((0, 0), (0, len(self.taps) - 1)))
        said = self.taps[0][windows]
        for j in range(1, len(self.taps)):
            said += self.taps[j][padded[:, j:j + WINDOW]]
        return said

    def strongest(self, windows: np.ndarray, front: np.ndarray, back: np.ndarray) -> np.ndarray:
        """The strongest answer of every filter in every window, two bytes looked up at a time."""
        pairs = byte_pairs(windows)
        said = front[pairs[:, :WINDOW]]
        said += back[pairs[:, 2:]]
        return said.max(axis=1)

    def shares(self, strongest: np.ndarray) -> np.ndarray:
        """Softmax over the languages."""
        sums = np.maximum(strongest, 0) @ self.weights + self.bias
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums / sums.sum(axis=1, keepdims=True)

    def predict(self, texts: Iterable[bytes | None]) -> list:
        """[languages, shares]: the likeliest language of each text over all of its windows."""
        front, back = ((self.taps[j][:, None] + self.taps[j + 1][None]).reshape(1 << 16, -1) for j in (0, 2))
        found, scores = [], []
        held: list[np.ndarray] = []

        def settle() -> None:
            rows = np.concatenate(held)
            shares = np.concatenate([self.shares(self.strongest(rows[at:at + WINDOWS_AT_ONCE], front, back))
                                     for at in range(0, len(rows), WINDOWS_AT_ONCE)])
            lengths = np.array([len(x) for x in held])
            mean = np.add.reduceat(shares, np.cumsum(lengths) - lengths) / lengths[:, None]
            found.extend(self.languages[i] for i in mean.argmax(axis=1))
            scores.extend(mean.max(axis=1).astype(float).clip(0, 1))
            held.clear()

        lettered = []
        for text in texts:
            lettered.append(has_letter(text))
            held.append(windows_of(text or b""))
            if sum(map(len, held[-1:])) >= WINDOWS_AT_ONCE or len(held) >= WINDOWS_AT_ONCE // 4:
                settle()
        if held:
            settle()
        return [[x if known else UNKNOWN for x, known in zip(found, lettered)],
                [x if known else 0.0 for x, known in zip(scores, lettered)]]


def train(texts: list[bytes], languages: list, seed: int = 11) -> LanguageModel:
    """Fit on labelled texts; without any, every text is of unknown language."""
    names, random = sorted(set(languages)) or [UNKNOWN], np.random.default_rng(seed)
    taps = random.normal(0, 0.1, (max(WIDTHS), 256, FILTERS * len(WIDTHS))).astype(np.float32)
    reach = np.repeat(WIDTHS, FILTERS) > np.arange(max(WIDTHS))[:, None]
    taps *= reach[:, None]
    model = LanguageModel(names, taps, random.normal(0, 0.1, (taps.shape[2], len(names))).astype(np.float32),
                          np.zeros(len(names), np.float32))
    windows, wanted = [], []
    for text, language in zip(texts, languages):
        rows = windows_of(text)
        picked = random.choice(len(rows), min(len(rows), TRAINING_WINDOWS), replace=False)
        windows.append(rows[picked])
        wanted += [names.index(language)] * len(picked)
    if len(names) < 2:
        return model
    windows, wanted = np.concatenate(windows), np.eye(len(names), dtype=np.float32)[wanted]
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (model.taps, model.weights, model.bias)]
    turn, each = 0, np.arange(taps.shape[2])
    for _ in range(PASSES):
        order = random.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows, goal = windows[order[at:at + BATCH]], wanted[order[at:at + BATCH]]
            said, turn = model.answers(rows), turn + 1
            places = said.argmax(axis=1)
            strongest = np.take_along_axis(said, places[:, None], axis=1)[:, 0]
            error = (model.shares(strongest) - goal) / len(rows)
            pull = (error @ model.weights.T) * (strongest > 0)
            slope = np.zeros_like(model.taps)
            padded = np.pad(rows, ((0, 0), (0, max(WIDTHS))))
            for j in range(max(WIDTHS)):   # only the bytes under each filter's strongest answer are moved
                np.add.at(slope[j], (np.take_along_axis(padded, places + j, axis=1), each[None]), pull * reach[j])
            for (value, mean, square), step in zip(state, (slope, np.maximum(strongest, 0).T @ error, error.sum(axis=0))):
                mean += 0.1 * (step - mean)
                square += 0.01 * (step ** 2 - square)
                value -= STEP * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-7)
    return model


def identify_languages(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       per_class: int = 250, longest: int = 20_000) -> DataFrame:
    """(id_col, lang_pred, score) for every document, from all windows of its text alone.

    ``labels`` (id_col, label) names the documents to learn from and their
    languages; at most about ``per_class`` of each language, none over
    ``longest`` characters, are used.  A text that is null or has no letter is
    of unknown language (``und``) with score 0.
    """
    labels = labels.select(id_col, F.col("label").cast("string").alias("label"))
    model = train(*labelled_sample(docs, labels, per_class, longest, id_col, text_col))
    return map_texts(docs, id_col, text_col, model.predict, "lang_pred string, score double")
