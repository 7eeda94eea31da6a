"""Toxicity by a weighted lexicon: Aho-Corasick matches in folded text, normalised by length."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.labelled import labelled_texts
from tidecast.llm.tables import saved
from tidecast.session import make_importable

# Cyrillic and Greek letters that look like Latin ones, beside the letter they imitate.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux"))
# Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "clown nose", "circus clown", "pond scum", "soap scum")

FOLDS = str.maketrans({
    **dict.fromkeys(string.punctuation + string.whitespace + "«»“”„’‘…–—¿¡ ", " "), "​": None, "­": None,
    **{chr(c): chr(c - 0xFEE0) for c in range(0xFF41, 0xFF5B)}, **HOMOGLYPHS, **SUBSTITUTES,
})

LEARNED_ROWS = 20_000
LONGEST_STEM = 9
# A word beginning counts as part of a text if one in so many of its words has it. Chance brings
# common syllables together now and then in any long text, and the added words do the same for short ones.
STEM_SPACING, ADDED_WORDS = 125, 50
ADDED_CHARS = 300


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries, each a folded word with a space before it and, if whole, after it."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0


def fold(text: str | None) -> str:
    """Lower-case letters with look-alikes and substituted digits resolved, and spaces for all punctuation."""
    return f" {(text or '').lower().translate(FOLDS)} "


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """All entries and exception phrases in one automaton; an exception has no weight."""
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    found.make_automaton()
    return found


def density(text: str | None, found: ahocorasick.Automaton) -> float:
    """Summed weights of the lexicon's words in a text per thousand characters.

    A word counts once, with its heaviest entry, and not at all inside an exception phrase.
    """
    folded = fold(text)
    starts: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in found.iter(folded) if len(found) else ():
        start = end - size + 1
        if weight is None:
            spared.append((start, end))
        else:
            starts[start] = max(weight, starts.get(start, 0.0))
    total = sum(w for start, w in starts.items() if not any(a <= start < b for a, b in spared))
    return 1000 * total / (len(folded) + ADDED_CHARS)


def score(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column, from 0 to 1. Null and empty texts have no match and score lowest."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = automaton(lexicon)
        for texts in batches:
            raw = np.fromiter((density(t, found) for t in texts), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(lexicon.slope * raw + lexicon.offset, -30, 30))))

    return scored(text)


def _stems(texts: Iterable[str]) -> Iterator[list[str]]:
    for text in texts:
        words = Counter(fold(text).split())
        least = (words.total() + ADDED_WORDS) / STEM_SPACING
        stems: Counter = Counter()
        whole = []
        for word, count in words.items():
            if len(word) > 2 and not word.isdigit():
                whole.append(f" {word} ")
                for n in range(3, min(len(word), LONGEST_STEM) + 1):
                    stems[word[:n]] += count
        yield whole + [f" {stem}" for stem, count in stems.items() if count >= least]


def _least_shingle(text: str) -> int:
    """The least hash of a text's three-word shingles, which near copies mostly share."""
    words = text.lower().split()
    return min((zlib.crc32(" ".join(s).encode("utf-8", "replace")) for s in zip(words, words[1:], words[2:])), default=zlib.crc32(text.encode("utf-8", "replace")))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = LEARNED_ROWS, entries: int = 5_000) -> Lexicon:
    """Learn entries, weights and scale from a sample of at most ``rows`` labelled documents.

    Candidates are whole words, and word beginnings frequent in a text. One enters the lexicon if its excess in
    toxic texts is larger than chance explains among so many candidates, and at least nine in
    ten texts with it are toxic; its weight is the logarithm of that excess. Of nested
    entries the most telling stays. Texts that share their least shingle hash, mostly near
    copies, count once. At most ``entries`` candidates, the most telling, are considered.
    With no labels the lexicon is empty and every text scores alike, below one half.
    """
    make_importable(docs.sparkSession)
    sample = labelled_texts(docs, labels, "toxic", rows)

    @F.pandas_udf("array<string>")
    def stems(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_stems(texts)), dtype=object)

    @F.pandas_udf("bigint")
    def least_shingle(texts: pd.Series) -> pd.Series:
        return pd.Series([_least_shingle(t) for t in texts], dtype="int64")

    distinct = sample.groupBy(least_shingle("text").alias("copy_of"), "label").agg(F.max("text").alias("text")).select("text", "label").persist()
    bad, good = (distinct.where(F.col("label") == y).count() for y in (1, 0))
    if not bad:
        distinct.unpersist()
        return Lexicon({}, offset=-3.0)
    counts = distinct.select(F.explode(stems("text")).alias("entry"), "label").groupBy("entry").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    counts = saved(counts, "lexicon_candidates")
    a, b, base = F.col("a"), F.col("b"), bad / max(1, bad + good)
    surprise = a * F.log(a / ((a + b) * base)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - base) + 1e-9))).otherwise(0)
    telling = counts.where((a >= 3) & (a >= 9 * b)).select("entry", "a", "b", surprise.alias("surprise"))
    chance = math.log(max(2, counts.where(a + b >= 4).count()))
    best = telling.where(F.col("surprise") > chance).orderBy(F.desc("surprise"), F.desc(F.length("entry")), "entry").limit(entries).collect()
    distinct.unpersist()
    weights: dict[str, float] = {}
    for row in best:
        entry = row.entry
        if not any(entry[:n] in weights for n in range(4, len(entry))) and not (entry[-1] != " " and any(w.startswith(entry) for w in weights)):
            weights[entry] = math.log((row.a + 0.5) / (bad + 1) / ((row.b + 0.5) / (good + 1)))
    return calibrated(Lexicon(weights), sample)


def calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the logistic scale that turns a text's density into a probability, by Newton steps."""
    made = Lexicon(lexicon.weights, lexicon.exceptions)
    rows = sample.select(score(F.col("text"), made).alias("p"), "label").toPandas()
    p = np.clip(rows.p.to_numpy(), 1e-12, 1 - 1e-12)
    x = np.column_stack([np.log(p / (1 - p)), np.ones(len(rows))])
    y, beta = rows.label.to_numpy(), np.zeros(2)
    for _ in range(30):
        q = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.diag([0.05, 0.05])
        beta += np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + ridge, x.T @ (y - q) - ridge @ beta)
    return Lexicon(lexicon.weights, lexicon.exceptions, float(beta[0]), float(beta[1]))
