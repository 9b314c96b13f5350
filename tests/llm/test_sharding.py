"""The lookup table's balance and stability, and placement of odd rows."""

from collections import Counter

import pytest

from marketfold.llm.jobs import document_shards
from marketfold.llm.sharding import fill_table, place_documents


def test_balanced_and_stable():
    names = [f"shard-{k}" for k in range(20)]
    before, after = fill_table(names), fill_table(names[:7] + names[8:])
    held = Counter(before)
    assert max(held.values()) - min(held.values()) <= 1
    after = [k + (k >= 7) for k in after]
    moved = sum(a != b for a, b in zip(before, after) if a != 7)
    assert moved / len(before) < 0.1


def test_placement(spark):
    rows = [(i, "t", "old") for i in range(3000)] + [(None, None, None), (5, "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = place_documents(docs, ["a", "b", "c"])
    assert found.columns == ["doc_id", "text", "shard"]
    found = found.collect()
    assert len(found) == len(rows) and len({r.shard for r in found if r.doc_id == 5}) == 1
    assert all(850 < n < 1150 for n in Counter(r.shard for r in found).values())
    assert place_documents(docs.limit(0), ["a"]).count() == 0


def test_names_must_be_distinct():
    with pytest.raises(ValueError):
        fill_table(["a", "a"])


def test_whole_documents_are_placed(spark, tmp_path):
    rows = [(1, "one", "a"), (2, None, "b"), (None, "three", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "shard"]
    assert {tuple(r)[:3] for r in found.collect()} == set(rows)
