"""Periodic runs against a search over all periods, over made-up texts."""

import random

import numpy as np
import pytest

from tidecast.llm.periodic_runs import lyndon_lengths, runs_in, without_repeats


def all_runs(words, min_exponent=4, min_length=6):
    """Every run, by comparing the text with itself at each distance; a run of a smaller period comes first."""
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                whole = (start, i - start, period)
                smaller = any(s <= start and start + whole[1] <= s + n for s, n, _ in found)
                if whole[1] >= max(min_length, min_exponent * period) and not smaller:
                    found.append(whole)
                start = i - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def random_text(pick):
    """Made up: random words of a small alphabet, with periodic stretches put in."""
    words = []
    for _ in range(pick.randrange(6)):
        words += pick.choices("abcd"[:pick.randrange(1, 5)], k=pick.randrange(8))
        root = pick.choices("abcd", k=pick.randrange(1, 7))
        words += (root * pick.randrange(1, 8))[:pick.randrange(1, 40)]
    return words


def test_lyndon_lengths_match_their_definition():
    pick = random.Random(1)
    for _ in range(400):
        codes = [pick.randrange(pick.choice([1, 2, 3, 9])) for _ in range(pick.randrange(1, 30))]
        codes = np.unique(codes, return_inverse=True)[1]
        text = codes.tolist()
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(n for n in range(1, len(text) - i + 1) if lyndon(text[i:i + n])) for i in range(len(text))]
        assert lyndon_lengths(codes).tolist() == want


@pytest.mark.parametrize("min_exponent", [3, 4])
def test_runs_match_a_search_over_all_periods(min_exponent):
    pick = random.Random(2)
    for _ in range(1500):
        words = random_text(pick)
        if words:
            codes = np.unique(words, return_inverse=True)[1]
            assert runs_in(codes, min_exponent, 6) == all_runs(words, min_exponent)


def test_documents_are_told_once(spark):
    pick = random.Random(3)
    texts = [" ".join(random_text(pick)) for _ in range(300)]
    texts += [None, "", " \t\n", "one", "né " * 50, "a b c\x0bd " * 4, "x y z " * 40_000, "the " + "very long " * 3 + "day", "w " * 100 + " ".join(map(str, range(3000)))]
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(5, texts[5], None), (None, "b " * 9, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = without_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = ("b " * 9 if r.doc_id is None else texts[r.doc_id] or "").encode().split()
        runs = [tuple(x) for x in r.runs]
        assert runs == (all_runs(words) if len(words) < 10_000 else [(0, 120_000, 3)])
        assert r.text.encode() == (b" ".join(kept_words(words, runs)) if len(words) < 10_000 else b"x y z")
    assert without_repeats(docs.limit(0)).count() == 0
