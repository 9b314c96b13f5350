"""Stages of the corpus pipeline on null and repeated doc_ids."""

from collections import Counter

import corpus_pipeline
from marketfold.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, source string"


def words(start, n=30):
    return " ".join(f"w{k}" for k in range(start, start + n))


def test_one_row_of_each_group_stays(spark):
    rows = [(5, words(0), "a"), (5, words(0), "a"), (5, words(100), "a"), (3, words(100), "b"), (None, words(200), "a"),
            (None, words(200), "a"), (None, words(0), "a"), (None, words(300), "b"), (8, words(400), "b"), (9, None, "b")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert found.columns == ["doc_id", "text", "source"]
    assert Counter(map(tuple, found.collect())) == Counter([rows[0], rows[3], rows[4], *rows[7:]])


def test_smallest_of_distinct_ids_stays(spark):
    rows = [(7, words(0), "a"), (2, words(0), "a"), (4, words(50), "a")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(map(tuple, found.collect())) == rows[1:]


def test_mixture_counts_every_row_for_itself(spark):
    rows = [(1, words(0), "a")] * 2 + [(None, words(k, 10), "a") for k in range(20)] + [(k % 7, words(k, 10), "b") for k in range(40)]
    found = corpus_pipeline.repeat_by_weight(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    taken = Counter()
    for r in found:
        taken[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mix_sources(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert any(r.doc_id is None for r in found)
    assert all(abs(taken[s] - target) <= 10 for s, target in targets.items())
    assert set(map(tuple, found)) <= set(rows)


def test_leaks_go_by_their_own_text(spark, tmp_path):
    item = "What is the old capital of the river country? It was never a large town."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item, "a"), (None, words(0), "a"), (3, f"{words(9)} {item}", "a"), (3, words(50), "a"), (4, None, "a")]
    found = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_whole_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert found.columns == [*docs.columns, "shard"] and found.select("shard").distinct().count() > 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[r.doc_id] == r.text for r in found.collect())
