"""Stretches of text that repeat with a period, found through Lyndon words, and texts with each repeat told once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import make_importable

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
# Bytes of text looked at together, besides the text that crosses the limit.
BYTES_AT_ONCE = 1 << 21


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at every place of a text of codes from 0 up.

    This is the grouping phase of Baier's suffix sorter (2016). Places are grouped by the
    Lyndon word known so far. The groups are finished from the highest down: each finished
    place is final, and the unfinished place before it takes its word on, which moves that
    place to a new group just above its old one.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes)).tolist()
    members = [order[a:b].tolist() for a, b in zip([0, *ends], ends)]
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    group = [*codes.tolist(), -1]
    # Unfinished places in text order; the last entry stands for both edges.
    before, after = [*range(-1, n - 1), n - 1], [*range(1, n + 1), 0]
    before[0] = n
    lengths = [0] * n
    top = len(members) - 1
    while top >= 0:
        own, copies = size[top], {}
        for i in members[top]:
            if group[i] == top:
                lengths[i] = own
                b, a = before[i], after[i]
                after[b], before[a] = a, b
                copies[b] = copies.get(b, 0) + 1
        copies.pop(n, None)
        moved = {}
        for place, times in copies.items():
            moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            places = moved[times, old]
            new, higher = len(members), above[old]
            members.append(places)
            size.append(size[old] + times * own)
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
            for place in places:
                group[place] = new
        top = below[top]
    return np.array(lengths)


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many entries two arrays have in common from their start on."""
    at, step, most = 0, 16, min(len(left), len(right))
    while at < most:
        end = min(at + step, most)
        differ = left[at:end] != right[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, step * 2
    return most


def runs_in(codes: np.ndarray, min_exponent: int, min_length: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text of codes, by start, then period.

    In a run, the least rotation of its period is the longest Lyndon word where it stands,
    either under the order of the codes or under the reverse (Bannai et al., "The Runs
    Theorem", 2017). With an exponent of three or more it stands there twice in a row.
    """
    found = set()
    codes = np.unique(codes, return_inverse=True)[1]
    for ranks in (codes, codes.max(initial=0) - codes):
        roots = lyndon_lengths(ranks)
        places = np.arange(len(roots))
        following = places + roots
        twice = np.flatnonzero(roots == np.append(roots, 0)[np.minimum(following, len(roots))])
        covered = {}
        for i, period in zip(twice.tolist(), roots[twice].tolist()):
            if i + period < covered.get(period, 0):
                continue
            end = i + period + agreement(codes[i:], codes[i + period:])
            start = i - agreement(codes[:i][::-1], codes[:i + period][::-1])
            covered[period] = end
            if end - start >= max(min_length, min_exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_pieces(codes: np.ndarray, text: np.ndarray, min_exponent: int, min_length: int) -> list[tuple[int, int]]:
    """The pieces (first, end) of texts that can hold runs; ``text`` numbers the text of each word.

    A run holds each of its words ``min_exponent`` times, so words rarer than that in their
    piece cut it, until no such word is left. No run is lost or shortened.
    """
    at, piece = np.arange(len(codes)), text
    while len(at):
        _, kind, count = np.unique(piece * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        often = count[kind] >= min_exponent
        if often.all():
            break
        at, piece = at[often], piece[often]
        starts = np.append(True, (np.diff(at) > 1) | (np.diff(piece) > 0))[:len(at)]
        piece = np.cumsum(starts)
        long = np.bincount(piece)[piece] >= min_length if len(at) else np.zeros(0, bool)
        at, piece = at[long], piece[long]
    firsts = np.flatnonzero(np.append(True, np.diff(piece) > 0)[:len(at)])
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(firsts, [*firsts[1:], len(at)])]


def _told_once(texts: list[str | None], min_exponent: int, min_length: int) -> Iterator[tuple[list[dict[str, int]], str]]:
    """The runs of each text and its words without the repeats."""
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], np.int64)
    sizes = np.array([len(ws) for ws in words])
    firsts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(words)), sizes)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in repeated_pieces(codes, text, min_exponent, min_length):
        found = runs_in(codes[a:b], min_exponent, min_length)
        offset = a - int(firsts[text[a]])
        runs.setdefault(int(text[a]), []).extend((start + offset, length, period) for start, length, period in found)
    for i, ws in enumerate(words):
        own = runs.get(i, [])
        if own:
            repeats = np.zeros(len(ws) + 1, np.int64)
            for start, length, period in own:
                repeats[start + period] += 1
                repeats[start + length] -= 1
            ws = [w for w, r in zip(ws, np.cumsum(repeats).tolist()) if not r]
        yield [{"start": s, "length": n, "period": p} for s, n, p in own], b" ".join(ws).decode("utf-8")


def without_repeats(docs: DataFrame, min_exponent: int = 4, min_length: int = 6) -> DataFrame:
    """Find every document's periodic runs of words and tell each repeated part once: (doc_id, runs, text).

    Words end at ASCII white space. A run is a longest stretch in which words a period apart
    are equal, with at least ``min_length`` words and ``min_exponent`` (three or more) periods;
    ``runs`` holds (start, length, period) in words, by start, then period. The text keeps
    what no run repeats, joined by single spaces. One row per row of ``docs``, rows that repeat
    an id included; null and empty texts give no runs and an empty text, an empty table gives
    an empty result. Other columns are not read.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be 3 or more")
    make_importable(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = (np.flatnonzero(np.diff(upto // BYTES_AT_ONCE)) + 1).tolist()
            for at, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(at, end - at)
                found = list(_told_once(part.column(1).to_pylist(), min_exponent, min_length))
                columns = [part.column(0), pa.array([runs for runs, _ in found], RUN_TYPE), pa.array([text for _, text in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(told, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
