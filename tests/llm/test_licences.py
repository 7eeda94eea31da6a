"""Licence notices against comparing every notice with every stretch of words."""

import random
import re
from collections import Counter

from tidecast.llm.licences import NOTICES, licence_notices, signal_words

NOTICE = {i: text for i, text in NOTICES}
GPL2 = next(text for i, text in NOTICES if i == "GPL-2.0-or-later")


def pairs_of(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(words, words[1:]))


def apart(found):
    """Of windows that overlap in a row, the one most like its notice, then the longest, the first, and the first listed."""
    best, group, reach = [], [], -1
    for window in sorted(found):
        if group and window[0] >= reach:
            best.append(max(group, key=lambda w: (w[3], w[4], -w[0], -w[2])))
            group = []
        group.append(window)
        reach = max(reach, window[1]) if len(group) > 1 else window[1]
    return best + ([max(group, key=lambda w: (w[3], w[4], -w[0], -w[2]))] if group else [])


def notices_by_trying_all(text, threshold=0.8):
    pairs, found = pairs_of(text or ""), []
    for number, (_, notice) in enumerate(NOTICES):
        own, windows = pairs_of(notice), []
        for start in range(len(pairs)):
            window = pairs[start:start + len(own)]
            similarity = 2 * sum((Counter(window) & Counter(own)).values()) / (len(own) + len(window))
            if window[0] in own and similarity >= threshold:
                windows.append((start, start + len(window), number, similarity, len(own)))
        found += apart(windows)
    return Counter(NOTICES[number][0] for _, _, number, _, _ in apart(found))


def test_notices_are_those_of_trying_all(spark):
    pick = random.Random(6)
    filler = "the license of a work under the terms of this software and any version may be free or not".split()
    # Made up: notices inside other text, with words changed, cut off, and side by side.
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(pick.randrange(1, 4)):
            words = pick.choice(NOTICES)[1].split()
            words = [pick.choice(filler) if pick.random() < 0.05 else w for w in words][:len(words) - pick.choice([0, 0, 2])]
            parts += pick.choices(filler, k=pick.randrange(12)) + words
        texts.append(pick.choice([" ", "\n * ", "  "]).join(parts))
    texts += [None, "", "license", NOTICES[0][1] * 2, "x " * 100_000 + NOTICES[0][1]]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(0, texts[0], None)]
    got = {}
    for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string, similarity double").repartition(4)).collect():
        assert 0.8 <= r.similarity <= 1
        got.setdefault(r.doc_id, {})[r.licence] = r.passages
    for i, text in enumerate(texts):
        assert got.get(i, {}) == dict(notices_by_trying_all(text)), text


def test_the_right_licence_is_named(spark):
    texts = {
        "Apache-2.0": "Copyright 2021 Example Corp. Licensed under the Apache License, Version 2.0. See the LICENSE file for details and the contributing guide.",
        "GPL-2.0-or-later": "/*\n * " + GPL2.replace(" the ", " the\n * ") + "\n */", "CC-BY-NC-4.0": NOTICE["CC-BY-NC-4.0"], "MIT": "RELEASED under the mit license", None: "A story about a license plate.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert {r.doc_id: r.licence for r in licence_notices(docs).collect()} == {i: name for i, name in enumerate(texts) if name}
    assert licence_notices(docs.limit(0)).count() == 0 and "by" not in signal_words(NOTICES, 0.8)
