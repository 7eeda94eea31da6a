"""Text operators against plain statements of what they compute, over made-up texts."""

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tidecast.llm import near_copies, piece_sampling, toxicity


@pytest.fixture(scope="module")
def sampler():
    return piece_sampling.PieceSampler(piece_sampling.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_fingerprints_are_majorities_over_shingles():
    pick = random.Random(2)
    texts = [None, "", " \t", "One", "one two", "ONE\x0btwo\x0cthree", "é É x y z", "a a a a a"]
    texts += [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(n)) for n in (3, 4, 50, 400)]
    for text in texts:
        folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_copies.simhash(text) % 2**64 == want, text


def test_densities_match_a_plain_search():
    pick = random.Random(3)
    for _ in range(300):
        entries = {" " + "".join(pick.choices("abc", k=pick.randint(1, 3))) + pick.choice(["", " "]): pick.random() for _ in range(5)}
        spared = tuple(" ".join("".join(pick.choices("abc", k=2)) for _ in range(2)) for _ in range(3))
        text = " ".join("".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(30))
        folded, total = f" {text} ", 0.0
        harmless = {i for p in spared for at in range(len(folded)) if folded.startswith(f" {p} ", at) for i in range(at, at + len(p) + 1)}
        for at in range(len(folded)):
            found = [w for e, w in entries.items() if folded.startswith(e, at)]
            total += max(found) if found and at not in harmless else 0.0
        got = toxicity.density(text, toxicity.automaton(toxicity.Lexicon(entries, spared)))
        assert math.isclose(got, 1000 * total / (len(folded) + toxicity.ADDED_CHARS), abs_tol=1e-9)


def test_samples_follow_the_weights_of_all_segmentations(sampler):
    text, n = " house", 40_000
    weights = {sampler.texts[int(i)].decode(): w for i, w in zip(sampler.ids[:-1], sampler.weights[:-1])}
    chances = {}
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
        pieces = tuple(text[a:b] for a, b in itertools.pairwise(at))
        if all(p in weights for p in pieces):
            chances[pieces] = math.prod(weights[p] for p in pieces)
    ids, ends = sampler.sample([text] * n, np.arange(n, dtype=np.uint64))
    drawn = [tuple(sampler.texts[int(i)].decode() for i in part) for part in np.split(ids, ends[:-1])]
    assert set(drawn) <= set(chances)
    for pieces, chance in chances.items():
        share = chance / sum(chances.values())
        assert abs(drawn.count(pieces) / n - share) <= 5 * math.sqrt(share / n) + 1e-4, pieces


def test_long_texts_are_sampled_in_stretches_with_the_same_result(sampler, monkeypatch):
    pick = random.Random(4)
    texts = ["".join(pick.choices(["river", " ", "  ", "\n", "é", " stone", "x" * 90], k=2000)), "", " ", "\n\n", "y" * 3000]
    monkeypatch.setattr(piece_sampling, "BATCH_CHARS", 500)
    assert len(list(piece_sampling.stretches(texts[0], 500))) > 20
    for text in texts:
        seeds = np.array([9], np.uint64)
        ids, ends, lossless = piece_sampling.encoded_texts(sampler, [text], seeds)
        assert lossless == [True] and ends.tolist() == [len(ids)] and np.array_equal(ids, sampler.sample([text], seeds)[0])


def test_ten_million_characters_are_encoded(sampler):
    text = "quiet river stone, amber cloud. " * 312_500
    model = piece_sampling.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    batch = pa.record_batch({"doc_id": [1], "seed": [5], "text": [text]})
    (out,) = piece_sampling.encoded_batches(iter([batch]), model, 1.0)
    assert out["lossless"].to_pylist() == [True] and len(out["pieces"][0]) == out["n_pieces"][0].as_py() > 1_000_000
