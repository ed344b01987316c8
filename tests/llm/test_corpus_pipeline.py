"""The corpus pipeline and each of its steps on rows made up for the tests."""

import random

import pytest

import corpus_pipeline
from farebox.llm.graph import without

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Mating 48 lad dig roter bas 12 pin figer gam tos bading cob lifer mon sit raning fol geta nib"


def rows():
    rng = random.Random(6)
    words = [rng.choice("bcdfglmnprst") + rng.choice("aeiou") + rng.choice("bcdfglmnprst") + rng.choice(["", "a", "er", "ing"]) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(60)]
    texts[50] = f"{texts[50]} {QUESTION}"
    texts += [texts[3], texts[4] + " more", "", None, " ".join("".join(rng.choices("xqzjkvw", k=9)) for _ in range(60))]
    out = [(i, t, ("en", None)[i % 9 == 8], ("a", "b", None)[i % 3], 0) for i, t in enumerate(texts)]
    return [*out, out[7]]  # a row that came twice


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows(), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


STEPS = dict(corpus_pipeline.STAGES)


def kept(spark, data_dir, step):
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = STEPS[step](spark, docs, data_dir)
    assert out.columns == docs.columns
    ids = sorted(r.doc_id for r in out.collect())
    assert STEPS[step](spark, docs.limit(0), data_dir).count() == 0
    return ids


def test_fluent_documents_stay(spark, data_dir):
    assert kept(spark, data_dir, "quality_model") == sorted([*range(62), 7])  # not the two without words, nor the gibberish


def test_one_of_similar_documents_stays(spark, data_dir):
    assert kept(spark, data_dir, "similar_documents") == sorted([*range(60), 62, 63, 64, 7])


def test_documents_with_a_question_go(spark, data_dir):
    assert kept(spark, data_dir, "benchmark_items") == sorted([*(i for i in range(65) if i != 50), 7])


def test_mix_takes_whole_documents(spark, data_dir):
    ids = kept(spark, data_dir, "source_mix")
    assert set(ids) <= set(range(65)) and max(ids.count(i) for i in ids) <= 4  # a row that came twice counts twice
    assert {62, 63} <= set(ids)


def test_result_has_texts_and_gapless_places(spark, data_dir):
    got = corpus_pipeline.run(spark, data_dir).collect()
    texts = {r[0]: r[1] for r in rows()}
    assert got and all(r.text == texts[r.doc_id] for r in got)
    assert not {50, 60, 61, 62, 63, 64} & {r.doc_id for r in got}
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_only_documents_that_may_go_are_shuffled(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*range(1000), 7, None]], "doc_id long, text string").checkpoint()
    left = without(docs, spark.createDataFrame([(7,), (7,), (8,), (5000,), (None,)], "doc_id long"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [i for i in range(1000) if i not in (7, 8)]
    assert left.where("doc_id is null").count() == 1
    # A row that surely stays reaches the result without an exchange.
    stays = left._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "Join" not in stays and "text" in stays
