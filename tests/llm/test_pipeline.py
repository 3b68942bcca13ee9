"""Every stage of the corpus pipeline on rows with shared and missing ids and clashing columns."""

from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, times string, leaks string, row string, shard string"
# Made-up texts: clean prose, a copy of it, and a quote of a benchmark item.
PROSE = [" ".join(f"{word} {k}{i}" for i, word in enumerate("the river runs past a mill and two old towns".split() * 4)) for k in "abcdefgh"]
ITEM = "which of the seven rivers in the northern valley carries the most water in a dry summer"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, PROSE[0]), (1, PROSE[1]), (None, PROSE[2]), (None, PROSE[3]), (2, PROSE[0]), (3, f"{PROSE[4]} {ITEM} {PROSE[5]}"), (4, PROSE[6]), (4, PROSE[6]), (None, PROSE[6])]
    rows = [(i, t, "en", "a", len(t), "mine", "mine", "mine", "mine", "mine") for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages_keep_columns_and_empty_tables(spark, docs, tables):
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables)
        assert sorted(kept.columns) == sorted(docs.columns), name
        assert kept.select("score", "times", "leaks", "row").distinct().count() == 1, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name


def test_only_copies_and_leaks_go(spark, docs, tables):
    texts = lambda df: Counter((row["doc_id"], row["text"]) for row in df.collect())
    kept = texts(corpus_pipeline.drop_near_duplicates(spark, docs, tables))
    assert kept == Counter([(1, PROSE[0]), (1, PROSE[1]), (None, PROSE[2]), (None, PROSE[3]), (3, docs.where("doc_id = 3").first()["text"]), (4, PROSE[6])])
    assert texts(corpus_pipeline.drop_leaks(spark, docs, tables)) == texts(docs.where("doc_id is null or doc_id <> 3"))
    assert texts(corpus_pipeline.keep_good(spark, docs, tables)) == texts(docs), "without labels every document is good"
    assert texts(corpus_pipeline.shard(spark, docs, tables)) == texts(docs)
