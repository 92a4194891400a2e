"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import documents


def test_stages_keep_the_columns_and_clean_documents(spark, out_dir):
    docs = documents(spark)
    item = "one benchmark passage with exactly ten words in it here"
    leak = spark.createDataFrame([(900, f"a b\n{item}", "aa", "s0", 1, None, None, None)], docs.schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs.unionByName(leak).write.parquet(f"{out_dir}/documents.parquet")
    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, out_dir).cache()
        assert docs.columns == before.columns, name
    left = [r.doc_id for r in docs.collect()]
    assert 900 not in left and len(left) > 20 and len([i for i in left if i is not None]) == len({i for i in left if i is not None})
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, out_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)


def test_copies_reach_the_search_for_near_duplicates(spark, out_dir):
    """Copies that make up a third of a source, and edited copies, keep their texts."""
    rows = [(i, f"own text {i} with words and many more words\nread more", None, "a", 50, None, None, None) for i in range(40)]
    rows += [(100 + i, "copied first line\n\n\ncopied second line", None, "a", 39, None, None, None) for i in range(20)]
    rows += [(300 + i, f"a shared paragraph of some length\nan edited one, about twice as long as the shared, with edit {i}", None, "a", 99, None, None, None) for i in range(20)]
    rows += [(200 + i, f"a long paragraph that every edited copy shares\nedit {i}", None, "a", 50, None, None, None) for i in range(20)]
    docs = spark.createDataFrame(rows, documents(spark).schema)
    got = {r.doc_id: r.text for r in dict(corpus_pipeline.STAGES)["site lines"](spark, docs, out_dir).collect()}
    assert got == {r[0]: r[1].removesuffix("\nread more") for r in rows}


def test_different_texts_of_one_id_stay(spark, out_dir):
    rows = [(1, text, None, "a", 1, None, None, None) for text in ("one text about a river", "something else altogether", "one text about a river")]
    docs = spark.createDataFrame(rows, documents(spark).schema)
    got = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, out_dir).collect()
    assert sorted(r.text for r in got) == ["one text about a river", "something else altogether"]
