"""The corpus pipeline over small tables with planted documents: which of them remain, and in what form."""

import os
import random

import pytest

import corpus_pipeline
from tidecast.llm import piece_sampling
from tidecast.sources.tables import table_path

WORDS = "river stone cloud amber quiet north fable lamp seven orbit maple drift ember pilot grain vault".split()


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: clean texts, toxic ones with a mild insult, copies, near copies, and a benchmark passage."""
    base = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(400)}
    for i in range(0, 400, 4):
        texts[i] = texts[i].replace(" ", " idiot ", 3)
    item = prose(9_000, 20)
    long = prose(9_001, 20_000)
    texts |= {
        501: prose(501), 502: prose(501).upper(), 503: prose(501),
        511: long, 512: long + " end",
        521: f"{prose(521)} {item} {prose(522)}",
        531: None, 532: "", 541: "Zwei Zeilen\n\nund   ein Emoji 😀",
    }
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(table_path(base, name))
    return base, texts


def test_planted_documents_go_and_clean_ones_stay(spark, folder):
    base, texts = folder
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    clean = {i for i in range(400) if i % 4}
    assert set(rows) & set(range(400)) == clean
    assert len({501, 502, 503} & set(rows)) == 1 and len({511, 512} & set(rows)) == 1
    assert 521 not in rows and 541 in rows and len({531, 532} & set(rows)) == 1
    sampler = piece_sampling.PieceSampler(piece_sampling.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert all(r.lossless and sampler.decode(r.pieces) == (texts[i] or "") for i, r in rows.items())


def test_every_stage_but_the_last_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(table_path(folder[0], "documents"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns
        assert stage(spark, docs.limit(0), folder[0]).count() == 0
