"""Text quality by a factorisation machine over hashed words, structure statistics and metadata."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.labelled import labelled_texts
from tidecast.session import make_importable

WORD_SLOTS = 1 << 13
# Each statistic is cut into this many steps, and each step is a feature of its own.
STEPS = 12
STATISTICS = ("letters", "capitals", "digits", "spaces", "signs", "word length", "different words", "commonest word", "different lines", "line length", "words ending in signs", "logarithm of words", "logarithm of n_chars")
FEATURES = WORD_SLOTS + STEPS * len(STATISTICS)
LEARNED_ROWS = 10_000

LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
DIGITS = re.compile(r"\d+")


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Scores of sparse rows, each (indices, values).

        The sum over all pairs of features is half the square of the factors' sum less the
        sum of their squares, so a row costs time linear in its features.
        """
        out = np.empty(len(features))
        for i, (at, x) in enumerate(features):
            parts = self.factors[at] * x[:, None]
            out[i] = self.bias + self.weights[at] @ x + 0.5 * ((parts.sum(axis=0) ** 2).sum() - (parts ** 2).sum())
        return out


def statistics(text: str, words: Counter, n_chars: float | None) -> list[float]:
    """Each statistic scaled to about 0 to 1; all are shares or logarithms, so length alone moves few of them."""
    chars, n = max(1, len(text)), max(1, sum(words.values()))
    share = lambda found: sum(map(len, found.findall(text))) / chars
    letters, capitals, digits = share(LETTERS), share(CAPITALS), share(DIGITS)
    spaces = (text.count(" ") + text.count("\n")) / chars
    lines = text.split("\n")
    ends = sum(k for w, k in words.items() if not w[-1].isalnum())
    return [
        letters, capitals, digits * 4, spaces * 2, (1 - letters - digits - spaces) * 3, letters * chars / n / 16,
        len(words) / n, max(words.values(), default=0) / n, len(set(lines)) / len(lines), math.log1p(chars / len(lines)) / 10, ends / n,
        math.log1p(n) / 12, math.log1p(max(0.0, n_chars)) / 14 if n_chars is not None and n_chars == n_chars else -1.0,
    ]


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's features as (indices, values): hashed words and the step each statistic falls on."""
    text = text or ""
    words = Counter(text.lower().split())
    slots: Counter = Counter()
    for word, count in words.items():
        slots[zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS] += count
    x = np.sqrt(np.fromiter(slots.values(), float, len(slots)))
    x /= max(1e-9, math.sqrt(x @ x))
    levels = statistics(text, words, n_chars)
    steps = [WORD_SLOTS + i * STEPS + min(STEPS - 1, 1 + int(max(0.0, v) * (STEPS - 1))) if v >= 0 else WORD_SLOTS + i * STEPS for i, v in enumerate(levels)]
    return np.concatenate([np.fromiter(slots, np.int64, len(slots)), np.array(steps)]), np.concatenate([x, np.full(len(steps), 0.5)])


def score(text: Column, n_chars: Column, model: FactorisationMachine) -> Column:
    """Quality of a text column, from 0 to 1. Null counts as empty; ``n_chars`` may be null."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sizes in batches:
            logits = np.fromiter((model.logits([features(t, n)])[0] for t, n in zip(texts, sizes)), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return scored(text, n_chars.cast("double"))


def train(docs: DataFrame, labels: DataFrame, rows: int = LEARNED_ROWS, rank: int = 8, epochs: int = 12) -> FactorisationMachine:
    """Fit the machine to ``labels.quality`` on a sample of at most ``rows`` labelled documents.

    Features are computed where the texts are; only their sparse form is gathered, and the
    row bound limits it. With no labels the machine answers one half for every text.
    """
    make_importable(docs.sparkSession)
    sample = labelled_texts(docs, labels, "quality", rows)

    @F.pandas_udf("struct<at:array<int>,x:array<float>>")
    def sparse(texts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        made = [features(t, n) for t, n in zip(texts, sizes)]
        return pd.DataFrame({"at": [a.astype(np.int32) for a, _ in made], "x": [x.astype(np.float32) for _, x in made]})

    held = sample.select(sparse("text", "n_chars").alias("f"), "label").select("f.at", "f.x", "label").toPandas()
    at, x, y = [np.asarray(a, np.int64) for a in held["at"]], [np.asarray(x, float) for x in held["x"]], held["label"].to_numpy(float)
    # A fixed order, whatever order the tasks ended in.
    order = sorted(range(len(y)), key=lambda i: (zlib.crc32(at[i].tobytes()), zlib.crc32(x[i].tobytes()), y[i]))
    return fitted([at[i] for i in order], [x[i] for i in order], y[order], rank, epochs)


def fitted(at: list[np.ndarray], x: list[np.ndarray], labels: np.ndarray, rank: int, epochs: int, rate: float = 0.02, decay: float = 1e-5, batch: int = 64) -> FactorisationMachine:
    """Minimise the logistic loss by Adam over mini-batches."""
    rng = np.random.default_rng(7)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))) if len(labels) else 0.0
    theta = np.column_stack([np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, rank))])  # a weight, then its factors
    first, second, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            idx, val = np.concatenate([at[i] for i in chosen]), np.concatenate([x[i] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(at[i]) for i in chosen])
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            parts = theta[idx] * val[:, None]
            sums = np.add.reduceat(parts, starts)
            squares = np.add.reduceat(parts[:, 1:] ** 2, starts)
            logits = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[chosen]) / len(chosen)
            slopes = np.column_stack([np.ones(len(row)), sums[row, 1:] - parts[:, 1:]]) * (val * error[row])[:, None]
            used, place = np.unique(idx, return_inverse=True)
            gradient = np.column_stack([np.bincount(place, slopes[:, k], len(used)) for k in range(rank + 1)]) + decay * theta[used]
            step += 1
            first[used] = 0.9 * first[used] + 0.1 * gradient
            second[used] = 0.999 * second[used] + 0.001 * gradient ** 2
            theta[used] -= rate * (first[used] / (1 - 0.9 ** step)) / (np.sqrt(second[used] / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * error.sum()
    return FactorisationMachine(bias, theta[:, 0].copy(), theta[:, 1:].copy())
