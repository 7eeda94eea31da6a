"""Benchmark items inside documents: size-partitioned MinHash sketches, then exact shingle containment."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.tables import saved
from tidecast.session import make_importable

WORD = re.compile(r"\w+")
# Characters of items that are sought in one pass over the documents.
BLOCK_CHARS = 8_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], width: int) -> set[str]:
    return {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}


def shingle_hashes(words: list[str], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words; equal only within one Python process."""
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - width + 1
    mixed = np.zeros(max(0, count), np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class ItemIndex:
    """Finds the items that a text contains to at least ``threshold`` of their shingles.

    Items are partitioned by their number of shingles, by powers of two. A text may lack a
    share of an item's shingles, at most (1 - threshold) of the partition's largest size. So
    each item is sketched by one more than that many of its least hashes: a text that
    contains the item holds at least one of them, and the search misses nothing. An item
    with fewer words than ``width`` says too little to be known inside a text: it only
    matches a text that has the same words and no others.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], width: int, threshold: float):
        self.threshold, self.width = threshold, width
        self.items = [(item_id, shingles(w, min(width, len(w))), min(width, len(w))) for item_id, text in items if (w := words_of(text))]
        largest: dict[int, int] = defaultdict(int)
        for _, held, _ in self.items:
            largest[len(held).bit_length()] = max(largest[len(held).bit_length()], len(held))
        sketched: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, held, w) in enumerate(self.items):
            size = math.floor((1 - threshold) * largest[len(held).bit_length()] + 1e-9) + 1
            least = np.sort(np.concatenate([shingle_hashes(s.split(" "), w) for s in held]))[:size]
            for h in least.tolist():
                sketched[w][h].append(number)
        self.sketches = {w: (np.array(sorted(held), np.uint64), held) for w, held in sketched.items()}

    def found_in(self, text: str | None) -> list[tuple[int | None, float]]:
        """(item id, share of its shingles that the text has) for every item contained."""
        words, found = words_of(text), []
        for width, (known, held) in self.sketches.items():
            if width < self.width and len(words) != width:
                continue
            hashes = shingle_hashes(words, width)
            met = hashes[known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes]
            numbers = sorted({n for h in set(met.tolist()) for n in held[h]})
            own = shingles(words, width) if numbers else set()
            for number in numbers:
                item_id, wanted, _ = self.items[number]
                share = len(wanted & own) / len(wanted)
                if share >= self.threshold:
                    found.append((item_id, share))
        return found


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items in blocks of bounded size; a small table is one block."""
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in part.select(F.col("item_id").cast("bigint"), "text").distinct().collect()]


def contained(text: Column, items: list[tuple[int | None, str | None]], width: int = 5, threshold: float = 0.8) -> Column:
    """For each text, an array of (item_id, containment) with every item it contains."""

    @F.pandas_udf("array<struct<item_id:bigint,containment:double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items, width, threshold)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in index.found_in(t)] for t in texts], dtype=object)

    return search(text)


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the benchmark items they contain.

    Words are compared in lower case without punctuation. ``items`` has ``item_id`` and
    ``text``; repeated items count once, and items or documents without words match nothing.
    Repeated documents each give their own rows. An empty table gives an empty result.
    """
    make_importable(docs.sparkSession)
    found = None
    for block in item_blocks(items):
        part = docs.select("doc_id", F.explode(contained(F.col("text"), block, width, threshold)).alias("hit")).select("doc_id", "hit.*")
        # Written before the next block is fetched, so the driver holds one block at a time.
        found = part if found is None else saved(found.unionAll(part), "contaminated")
    return found


def without_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    make_importable(docs.sparkSession)
    for number, block in enumerate(item_blocks(items)):
        if number:
            docs = saved(docs, "uncontaminated")
        docs = docs.where(F.size(contained(F.col("text"), block, width, threshold)) == 0)
    return docs
