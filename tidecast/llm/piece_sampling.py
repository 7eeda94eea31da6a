"""Sampled SentencePiece segmentations: forward filtering, backward sampling, and lossless decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.session import make_importable

SPACE = "▁"
# Places that no piece crosses: before a blank that ends a word, and on both sides of a line end.
SEGMENT_STARTS = re.compile(r"(?<=[^ ])(?= )|(?=\n)|(?<=\n)")
# Characters of text sampled together.
BATCH_CHARS = 500_000
# The weight of spelling a character as bytes; any piece is likelier.
BYTES_WEIGHT = 1e-6
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 20


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def mixed(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: evenly spread 64-bit numbers from any."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PieceSampler:
    """Draws segmentations of texts from the lattice of a SentencePiece vocabulary.

    A piece weighs its unigram probability; a vocabulary built by merges has ranks instead,
    and weighs by Zipf's law. ``sharpness`` raises weights to a power: the higher it is, the
    nearer the samples are to the best segmentation. A character that no piece covers,
    and a literal ``▁``, become byte pieces.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte, vocabulary.is_unused)
        ids = np.array([i for i in range(vocabulary.get_piece_size()) if not any(kind(i) for kind in special)])
        pieces = [vocabulary.id_to_piece(int(i)).replace(SPACE, " ") for i in ids]
        scores = np.array([vocabulary.get_score(int(i)) for i in ids])
        log_weights = -np.log(2.0 + ids) if (scores == np.round(scores)).mean() > 0.99 else scores
        self.longest = max(map(len, pieces))
        self.powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(self.longest, BASE))])
        hashes = np.array([self.prefix_hashes(codes(p))[-1] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(0))  # the last entry stands for no piece
        self.ids = np.append(ids[order], -1)
        self.weights = np.append(np.exp(sharpness * log_weights)[order], 0.0)
        self.slots = np.full(1 << SLOTS, len(order), np.int32)
        self.slots[self._slot(self.hashes[:-1])] = np.arange(len(order))
        self.bytes = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.texts = {int(i): p.encode() for i, p in zip(ids, pieces)} | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(32))) * BASE) >> np.uint64(64 - SLOTS)

    @staticmethod
    def prefix_hashes(text: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all prefixes, from which any substring's hash follows."""
        mixed_codes = mixed(text.astype(np.uint64) + np.uint64(1))
        # h[i + 1] = h[i] * BASE + code, as a running sum of codes over powers of the base's inverse
        n = len(text)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse)]))
        up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, BASE)]))
        return np.concatenate([[np.uint64(0)], np.cumsum(mixed_codes * down[1:])]) * up

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place in ``ids`` and ``weights`` of each substring, by its hash."""
        none = len(self.ids) - 1
        at = self.slots[self._slot(hashes)]
        wrong = np.flatnonzero((self.hashes[at] != hashes) & (at != none))
        if len(wrong):  # another piece, or one that shares its slot
            near = np.searchsorted(self.hashes[:-1], hashes[wrong])
            near = np.minimum(near, none - 1)
            at[wrong] = np.where(self.hashes[near] == hashes[wrong], near, none)
        return at

    def chances(self, text: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Forward filtering over segments of ``text`` that end at ``ends``.

        Row ``e`` of the result holds, for n = 1, 2, ..., the chance that the piece which ends
        at ``e`` has at most n characters, given all ways to reach ``e`` from its segment's
        start. Ends are taken in order of their distance from that start, all segments at once.
        """
        n_chars, width = len(text), self.longest
        sizes = np.diff(ends, prepend=0)
        start = np.repeat(ends - sizes, sizes)
        into = np.arange(1, n_chars + 1) - start  # characters from the segment's start to each end
        table = np.zeros((n_chars + 1, width), np.float32)
        alive = np.arange(1, n_chars + 1)
        for n in range(1, width + 1):
            alive = alive[into[alive - 1] >= n]
            weights = self.weights[self.find(hashes[alive] - hashes[alive - n] * self.powers[n])]
            table[alive, n - 1] = weights if n > 1 else np.where(weights > 0, weights, BYTES_WEIGHT)
        mass = np.ones(n_chars + 1 + width)  # from ``width`` on; a segment's start always counts as 1
        closes = np.zeros(n_chars + 1, bool)
        closes[ends] = True
        order = np.argsort(into.astype(np.uint16) if into.max() < 1 << 16 else into, kind="stable") + 1  # short numbers sort faster
        back = width - np.arange(1, width + 1)
        begin = 0
        for distance, count in enumerate(np.bincount(into)[1:].tolist(), 1):
            at, reach = order[begin:begin + count], min(distance, width)  # no piece reaches before the start
            begin += count
            sums = np.cumsum(table[at, :reach] * mass[at[:, None] + back[:reach]], axis=1)
            total = sums[:, -1]
            table[at, :reach] = sums / total[:, None]
            mass[at + width] = np.where(closes[at], 1.0, total)
            small = at[(total < 1e-150) & ~closes[at]]
            if len(small):  # only the ratios of the last few matter
                mass[small[:, None] + back + 1] *= 1e150
        return table

    def shared_chances(self, text: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``chances`` computed once for equal segments, and how far each segment lies from its rows."""
        sizes = ends - starts
        powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(sizes.max(), BASE))])
        _, first, which = np.unique(hashes[ends] - hashes[starts] * powers[sizes], return_index=True, return_inverse=True)
        closes = np.cumsum(sizes[first])
        opens = closes - sizes[first]
        different = text[np.repeat(starts[first] - opens, sizes[first]) + np.arange(closes[-1])]
        return self.chances(different, self.prefix_hashes(different), closes), opens[which] - starts

    def sample(self, texts: Sequence[str], seeds: np.ndarray, skipped: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids end.

        No piece crosses from a letter to a space or over a line end, so texts fall apart
        into segments there. Backward sampling then draws each segment's pieces from its end.
        A draw depends on the text's seed and its place in the text alone, not on the
        texts beside it. ``skipped`` characters stand before each given text in its whole one.
        """
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        text = codes("".join(texts))
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space, line = text == 32, text == 10
        cut = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        ends = np.union1d(np.flatnonzero(cut) + 1, text_ends[text_ends > 0])
        hashes, stop = self.prefix_hashes(text), np.concatenate([[0], ends[:-1]])
        table, shift = self.shared_chances(text, hashes, stop, ends)
        row = np.searchsorted(text_ends, ends - 1, side="right")
        text_start, seed = np.concatenate([[0], text_ends])[row], seeds[row]
        at, live, drawn, steps = ends.copy(), np.arange(len(ends)), [], np.zeros(len(ends), np.int64)
        while len(live):
            end = at[live]
            u = (mixed(seed[live] + (end - text_start[live] + skipped).astype(np.uint64) * BASE) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            size = np.argmax(table[end + shift[live]] > u[:, None], axis=1) + 1
            found = self.ids[self.find(hashes[end] - hashes[end - size] * self.powers[size])]
            drawn.append((live, np.where(found < 0, ~text[end - 1].astype(np.int64), found)))
            at[live] = end - size
            steps[live] += 1
            live = live[at[live] > stop[live]]
        last = np.cumsum(steps)
        ids = np.empty(last[-1], np.int64)
        for step, (segments, pieces) in enumerate(drawn):
            ids[last[segments] - 1 - step] = pieces
        return self._with_bytes(ids, np.concatenate([[0], last])[np.searchsorted(ends, text_ends, side="right")])

    def _with_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that no piece covers, stored as complements of their codes, by their bytes."""
        bare = np.flatnonzero(ids < 0)
        if len(bare):
            found, which = np.unique(~ids[bare], return_inverse=True)
            spelt = [chr(c).encode("utf-8", "surrogatepass") for c in found.tolist()]
            widths = np.ones(len(ids), np.int64)
            widths[bare] = np.array([len(s) for s in spelt])[which]
            starts = np.concatenate([[0], np.cumsum(widths)])
            ids = np.repeat(ids, widths)
            padded = self.bytes[np.array([list(s.ljust(4)) for s in spelt])]
            for k in range(4):
                some = widths[bare] > k
                ids[starts[bare[some]] + k] = padded[which[some], k]
            ends = starts[ends]
        return ids.astype(np.int32), ends

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def sampler(model: bytes, sharpness: float = 1.0) -> PieceSampler:
    """One sampler per vocabulary in each Python process."""
    return PieceSampler(model, sharpness)


def runs(sizes: list[int], most: int) -> Iterator[slice]:
    """Cut rows into runs of at most ``most`` characters, or single rows where one is longer."""
    begin = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield slice(begin, i)
            begin, held = i, 0
        held += size
    yield slice(begin, len(sizes))


def stretches(text: str, most: int) -> Iterator[tuple[int, str]]:
    """Cut a text at the first place after every ``most`` characters that no piece crosses: (start, stretch)."""
    begin = 0
    while begin < len(text):
        cut = SEGMENT_STARTS.search(text, begin + most)
        end = cut.start() if cut else len(text)
        yield begin, text[begin:end]
        begin = end


def encoded_texts(own: PieceSampler, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bool]]:
    """Piece ids of all texts in a row, where each text's ids end, and whether they decode to it.

    A text on its own may be very long. It is sampled stretch by stretch, with the same result,
    so that only its ids grow with it, not the tables of chances.
    """
    if len(texts) > 1:
        ids, ends = own.sample(texts, seeds)
        return ids, ends, [own.decode(part.tolist()) == text for part, text in zip(np.split(ids, ends[:-1]), texts)]
    drawn, lossless = [np.zeros(0, np.int32)], True
    for start, stretch in stretches(texts[0], BATCH_CHARS):
        ids, _ = own.sample([stretch], seeds, start)
        drawn.append(ids)
        lossless &= own.decode(ids.tolist()) == stretch
    ids = np.concatenate(drawn)
    return ids, np.array([len(ids)]), [lossless]


def encoded_batches(batches: Iterator[pa.RecordBatch], model: bytes, sharpness: float) -> Iterator[pa.RecordBatch]:
    """Encode batches of (doc_id, seed, text), and pass each run of texts on before the next is read."""
    own = sampler(model, sharpness)
    for batch in batches:
        sizes, seeds = pc.utf8_length(batch["text"]).to_pylist(), mixed(batch["seed"].to_numpy().view(np.uint64))
        for run in runs(sizes, BATCH_CHARS) if sizes else ():
            part = batch.slice(run.start, run.stop - run.start)
            texts = part["text"].to_pylist()
            ids, ends, lossless = encoded_texts(own, texts, seeds[run])
            starts = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(starts, pa.array(ids)), pa.array(np.diff(starts)), pa.array(lossless, pa.bool_())],
                names=["doc_id", "pieces", "n_pieces", "lossless"],
            )


def decoded(pieces: Column, model: bytes) -> Column:
    """The text that piece ids came from, exactly."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        own = sampler(model)
        return pd.Series([own.decode(r.tolist()) for r in rows], dtype=object)

    return decode(pieces)


def encode_documents(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Encode every document with one sampled segmentation: (doc_id, pieces, n_pieces, lossless).

    Null texts count as empty and have no pieces. Rows with the same id and text get the same
    pieces; a null id is a key like any other. An empty table gives an empty result.
    ``lossless`` says that decoding the pieces gave the text back.
    """
    make_importable(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")).alias("seed"), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL("pieces array<int>, n_pieces int, lossless boolean")])
    return rows.mapInArrow(lambda batches: encoded_batches(batches, model, sharpness), schema)
