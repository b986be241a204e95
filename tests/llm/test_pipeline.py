"""The stages from documents to token ids, over small tables that the tests make up."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "quality string, _key int, _id int, _hash int, row int, key int, chunk int, id string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    vocabulary = [f"w{i}é" for i in range(3000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passage, leaked = words(60), words(15)
    texts = [" ".join(words(80)) for _ in range(30)]
    texts += [" ".join(words(40) + passage + words(40)), " ".join(words(50) + passage + words(30)), " ".join(words(40) + leaked + words(40))]
    texts += [texts[0], None, "", "too short", "again " * 100]
    rows = [(i, t, "en", "web", None if t is None else len(t), "q", 1, 2, 3, 4, 5, 6, "x") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, (None, texts[1], *rows[1][2:])], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 30, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(leaked)), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r)[5:] for r in kept.collect()} == {("q", 1, 2, 3, 4, 5, 6, "x")}
        docs = corpus_pipeline.cut_lineage(kept)
        left.append({r.doc_id: r.text for r in docs.collect()})
        assert len(left[-1]) == docs.count()
    good, first, cut, clean = left
    assert set(good) == {*range(34), None}                 # short, repetitive and missing texts go
    assert set(first) == set(range(33))                    # copies go
    assert {i for i in cut if cut[i] != first[i]} == {31}  # the later of the two texts with one passage
    assert len(cut[31].split()) == 80
    assert set(clean) == set(range(33)) - {32}             # the text with the benchmark's passage goes
    ids = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in ids.collect()} == set(clean) and ids.columns == ["doc_id", "lang", "source", "ids"]


def test_no_documents_and_missing_texts_pass_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.where("text IS NULL"), folder).count() == 1
