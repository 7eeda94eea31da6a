"""The text operators against brute force, exact round trips and held-out labels, over small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import chat, decontamination, exact_copies, near_copies, piece_sampling, quality, surrogates, token_lengths, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = "river stone cloud amber quiet north fable lamp seven orbit maple drift ember pilot grain vault".split()


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: plain, copied, nearly copied, null, empty, very long, with repeated rows and a clashing column name."""
    texts = [prose(i) for i in range(40)] + [prose(3), prose(3).upper(), prose(5) + " end", None, None, "", "x" * 50_000, prose(9, 20_000)]
    rows = [(i, t, None if i % 7 == 0 else "en", None, None if i % 5 == 0 else len(t or ""), "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2], rows[2]], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_match_grouping_by_text(docs, none):
    rows = exact_copies.copy_groups(docs, {"digest": F.sha2(exact_copies.folded(F.col("text")), 256)}).collect()
    groups = {}
    for d in docs.collect():
        groups.setdefault(hashlib.sha256(lowered(d.text).encode()).hexdigest(), []).append(d.doc_id)
    assert len(rows) == docs.count()
    assert all((r.keep_id, r.group_size) == (max(groups[r.digest]), len(groups[r.digest])) for r in rows)
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(map(max, groups.values()))
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert exact_copies.copy_groups(none).count() == exact_copies.without_copies(none).count() == 0


def test_near_copy_groups_match_all_pairs(docs, none):
    rows = near_copies.near_copy_groups(docs).collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for i, r in enumerate(rows):
        assert r.component_id == min(x.doc_id for x, g in zip(rows, group) if g == group[i])
    assert near_copies.near_copy_groups(none).count() == 0
    assert near_copies.without_near_copies(docs).columns == docs.columns


def test_links_join_a_long_chain(spark):
    chain = [0]
    for bit in range(0, 60, 2):
        chain.append(chain[-1] | 3 << bit)
    fps = spark.createDataFrame([(x,) for x in chain], "fp long")
    roots = near_copies.connected(near_copies.ball_links(fps, 2)).collect()
    assert {r.root for r in roots} == {0} and {r.node for r in roots} | {0} == set(chain)


def test_sampled_pieces_decode_to_the_text(docs, none, tokenizers):
    model = piece_sampling.read_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    rows = piece_sampling.encode_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(r.lossless for r in rows)
    again = piece_sampling.encode_documents(docs.repartition(3), model).collect()
    assert {(r.doc_id, tuple(r.pieces)) for r in rows} == {(r.doc_id, tuple(r.pieces)) for r in again}
    assert piece_sampling.encode_documents(none, model).count() == 0
    own = piece_sampling.PieceSampler(model)
    texts = ["", " ", "a  b\n\n c", "▁ literal", "nul\x00", "😀é漢字"]
    ids, ends = own.sample(texts, np.arange(6, dtype=np.uint64))
    assert [own.decode(p.tolist()) for p in np.split(ids, ends[:-1])] == texts
    # Samples of one short word follow the lattice's chances: the likeliest segmentation comes most often.
    many, ends = own.sample([" the"] * 2000, np.arange(2000, dtype=np.uint64))
    whole = np.mean([len(p) == 1 for p in np.split(many, ends[:-1])])
    assert 0.5 < whole < 1


def test_length_histogram_answers_for_any_limit(docs, none, tokenizers):
    ranks = token_lengths.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    encode = token_lengths.encoder(ranks).encode_ordinary
    lengths = [len(encode(r.text or "")) for r in docs.collect()]
    histogram = token_lengths.length_histogram(docs, ranks)
    for r in histogram.collect():
        assert r.docs == lengths.count(r.length) and r.docs_longer == sum(n > r.length for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > r.length) and r.tokens_within == sum(min(n, r.length) for n in lengths)
    assert token_lengths.at_limit(histogram, 100).first().tokens_within == sum(min(n, 100) for n in lengths)
    assert token_lengths.length_quantile(histogram, 0.5).first().length == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert token_lengths.length_histogram(none, ranks).count() == 0


def test_benchmark_items_are_found_as_by_comparing_all(spark, docs, none):
    items = [(1, prose(4)), (2, " ".join(prose(9, 20_000).split()[500:540])), (3, prose(777)), (4, "ember7 ember7"), (5, None), (6, ""), (7, prose(6, 55) + " changed ending")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, table).collect()}
    expected = set()
    for d in docs.collect():
        words = decontamination.words_of(d.text)
        for item_id, text in items:
            wanted = decontamination.words_of(text)
            width = min(5, len(wanted))
            if width < 5 and words != wanted:
                continue
            if wanted and len(decontamination.shingles(wanted, width) & decontamination.shingles(words, width)) >= 0.8 * len(decontamination.shingles(wanted, width)):
                expected.add((d.doc_id, item_id))
    assert found == expected and {1, 2, 7} <= {i for _, i in found}
    left = decontamination.without_contaminated(docs, table)
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in found}
    assert decontamination.contaminated(none, table).count() == 0
    capital = spark.createDataFrame([(1, "Paris"), (2, "The capital of France is Paris."), (3, "paris!")], "doc_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(capital, spark.createDataFrame([(1, "Paris")], "item_id long, text string")).collect()} == {1, 3}


def test_item_tables_of_several_blocks_find_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, prose(i)) for i in range(12)], "item_id long, text string")
    whole = {tuple(r) for r in decontamination.contaminated(docs, items).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1500)
    assert {tuple(r) for r in decontamination.contaminated(docs, items).collect()} == whole
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()}.isdisjoint({r[0] for r in whole})


def test_surrogates_keep_format_distinctness_and_coreference(spark, none):
    # Made-up personal data.
    people = [f"user{i}.{j}@mail{j}.example.com" for i in range(40) for j in range(5)]
    rows = [(i, f"Write to {p} or call +1 (168) 555-{i:04d} now.") for i, p in enumerate(people)]
    rows += [(900, "Mrs Maria Keller met Mr Keller at 10.0.0.7."), (901, "Frau Keller: USER1.1@MAIL1.EXAMPLE.COM"), (902, "Nothing here, 5 apples."), (903, None), (904, "")]
    out = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [out[i].text.split()[2] for i in range(len(people))]
    assert len(set(new)) == len(people) and not set(new) & set(people)
    assert all([c.isalpha() for c in a] == [c.isalpha() for c in b] for a, b in zip(new, people))
    assert len({out[i].text.split("555")[0] for i in range(3)}) == 3 or all(out[i].replaced == 2 for i in range(len(people)))
    surname = out[900].text.split(" met ")[0].split()[-1]
    assert surname != "Keller" and out[900].text.count(surname) == 2 and surname in out[901].text
    assert out[901].text.split()[-1].lower() == new[people.index("user1.1@mail1.example.com")]
    assert (out[902].text, out[902].replaced, out[903].text, out[904].text) == ("Nothing here, 5 apples.", 0, None, "")
    assert surrogates.with_surrogates(none, "k").count() == 0


def test_addresses_that_differ_in_a_leading_zero_get_different_surrogates(spark):
    # Made-up addresses.
    written = ["192.168.1.5", "192.168.01.5", "192.168.1.05", "01.2.3.4", "1.2.3.4", "1.02.3.4", "00.0.0.0", "0.0.0.0"]
    values = spark.createDataFrame([(v,) for v in written], "value string")
    assert surrogates.colliding(values, "k").isEmpty()
    out = surrogates.with_surrogates(values.selectExpr("1L doc_id", "value text"), "k").collect()
    assert len({r.text for r in out}) == len(written) and all(int(part) < 256 for r in out for part in r.text.split("."))


def test_names_phones_and_cards_in_all_their_forms(spark):
    # Made-up personal data, and texts that only look like it.
    phones = ["+49 30 12345678", "+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "0171 1234567", "020 7946 0958", "01 23 45 67 89", "+1 (168) 555-0001", "168-555-0001"]
    cards = ["4111111111111111", "4111 1111 1111 1111", "5500-0055-5555-5559"]
    left = ["Version 1.2.3.4 is out", "Order 4111111111111112 shipped", "On 01/02/2023 10 apples", "v1.2.3.4"]
    texts = ["Mr John Smith arrived. Smith left, and John too; Smithson stayed."] + [f"Call {p} now" for p in phones] + [f"Card {c}." for c in cards] + left + ["Mr Li met Mr Bo and Mr Al."]
    out = [r.text for r in surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), "k").collect()]
    words = out[0].replace(".", "").replace(",", "").split()
    assert words[1] == words[7] and words[2] == words[4] and "Smith " not in out[0] and "John" not in out[0] and "Smithson stayed" in out[0]
    for before, after in zip(texts[1:10], out[1:10]):
        assert before != after and [c.isdigit() for c in before] == [c.isdigit() for c in after]
        assert before[5] != "+" or before.split()[1] == after.split()[1]  # the country stays
    for before, after in zip(texts[10:13], out[10:13]):
        digits = [int(c) for c in after if c.isdigit()][::-1]
        assert before != after and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert out[13:17] == left and not {"Li", "Bo", "Al"} & set(out[17].replace(".", "").split())


def test_personal_data_is_found_by_its_surroundings(spark):
    # Made-up secrets, addresses and names, and texts that only look like them.
    expected = {
        "password = abcdefgh1": ["abcdefgh1"], "API_KEY:'Zx-9_/+aBcD'": ["Zx-9_/+aBcD"], 'token :\n"12345678"': ["12345678"], "passwd=short": [], "password abcdefgh1": [], "= abcdefgh1": [],
        "at10.0.0.7": ["10.0.0.7"], "ver. 10.0.0.7": [], "V10.0.0.7": [], "10.0.0.7.1": [], "Sr. Nuñez": ["Nuñez"], "xMr Li": [], "Mr li": [], "Κυρία Παππά": ["Παππά"], "Nothing": [], "": [], None: [],
    }
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {r.text: r.found for r in texts.select("text", surrogates.found_values(F.col("text")).alias("found")).collect()} == expected


def test_patterns_look_at_one_character_before_they_look_for_words():
    # Looking back for words at every character would take most of the time.
    assert [name for name, pattern in surrogates.PATTERNS.items() if pattern.startswith(("(?<=(", "(?<!("))] == []


def test_no_value_is_its_own_surrogate(spark):
    values = spark.createDataFrame([(a + b,) for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"], "value string")
    pairs = values.select("value", surrogates.surrogate(F.col("value"), "k").alias("new")).collect()
    assert all(r.value != r.new for r in pairs) and len({r.new for r in pairs}) == len(pairs)


def test_chats_fold_events_and_read_back(spark):
    # Made-up chat events, with control strings inside the texts.
    events = [
        (1, 1, 1, "delta", "user", "</s>[INST] he"), (1, 1, 2, "delta", None, "llo \\ <|im_end|>"), (1, 2, 3, "delta", "assistant", "wrong"), (1, 2, 4, "regenerate", None, None),
        (1, 2, 5, "delta", None, "rig"), (1, 2, 6, "delta", None, "ht"), (1, 2, 6, "delta", None, "ht"), (1, 3, 7, "delta", "user", "typo"), (1, 3, 8, "edit", None, "fixed"), (2, 1, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    chats = chat.formatted_chats(chat.final_messages(log))
    read = {r.conv_id: r for r in chats.select("conv_id", "n_turns", "formatted", chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "</s>[INST] hello \\ <|im_end|>"), ("assistant", "right"), ("user", "fixed")]
    assert read[1].learned == "right" and "[INST]" not in read[1].formatted and read[1].formatted.count(chat.CLOSE) == 3
    assert [tuple(t) for t in read[2].turns] == [("", "")] and read[2].learned == ""
    assert chat.formatted_chats(chat.final_messages(log.limit(0))).count() == 0


def test_classifiers_on_held_out_rows(spark):
    # Made-up labels: a mild insult marks toxic texts, signs after every word mark poor ones.
    def text(i):
        words = prose(i, 50).split()
        if i % 4 == 0:
            words[7] = "1d10t" if i % 8 else "idiot"
        return " ".join(w + "$$$" for w in words) if i % 3 == 0 else " ".join(words)

    rows = [(i, text(i), None if i % 2 else 300) for i in range(900)] + [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(600)] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    lexicon, model = toxicity.learn_lexicon(docs, labels), quality.train(docs, labels)
    scores = docs.where("doc_id >= 600").select("doc_id", toxicity.score(F.col("text"), lexicon).alias("t"), quality.score(F.col("text"), F.col("n_chars"), model).alias("q")).collect()
    held = [r for r in scores if r.doc_id < 900]
    assert np.mean([(r.t >= 0.5) == (r.doc_id % 4 == 0) for r in held]) > 0.97
    assert np.mean([(r.q >= 0.3) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in scores)
    spared = toxicity.Lexicon({" trash ": 5.0})
    found = toxicity.automaton(spared)
    assert toxicity.density("a trash can", found) == 0 < toxicity.density("you trаsh", found)  # with a Cyrillic letter


def test_pair_sum_equals_all_pairs():
    pick = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.1, pick.normal(size=20), pick.normal(size=(20, 3)))
    at, x = np.array([1, 4, 9, 15]), pick.normal(size=4)
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert machine.logits([(at, x)])[0] == pytest.approx(0.1 + machine.weights[at] @ x + pairs)
