"""The stages of the corpus pipeline on small invented rows with columns whose names the stages use."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from skytrail import workspace

CLASHING = ["score", "lang_pred", "whole", "size", "target", "document", "kept", "cut"]


def test_stages_keep_columns_and_clean_documents(spark, docs, texts, scratch):
    own = docs.drop("size").select("*", *[F.col("doc_id").cast("string").alias(c) for c in CLASHING])
    own.write.parquet(f"{scratch}/documents.parquet")
    passage = " ".join(texts[3].split()[40:96])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows, left = own, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == own.columns, name
        left[name] = Counter(r.doc_id for r in rows.select("doc_id", "text", *CLASHING).collect() if r.whole == r.size == str(r.doc_id))
    assert not {5, 6, 7, 10} & left["language ID"].keys() and {0, 3, 8, 11, 12} <= left["language ID"].keys()
    assert {0, 3, 4, 8, 12} <= left["near duplicates"].keys() and not {1, 2, 9} & left["near duplicates"].keys()
    assert not {3, 4} & left["benchmark decontamination"].keys() and {0, 8, 12} <= left["benchmark decontamination"].keys()
    assert max(left["source mixing"].values()) <= 3
    tokens = corpus_pipeline.run(spark, scratch)
    assert Counter(r.doc_id for r in tokens.collect()) == left["source mixing"]


def test_empty_corpus_passes_all_stages(spark, no_docs, scratch):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def _bytes_stored(spark, name):
    return sum(f.stat().st_size for f in Path(workspace.shared_root(spark), "llm", name).rglob("*.parquet"))


def test_dropping_documents_leaves_texts_in_place(spark, docs, texts, scratch):
    passage = " ".join(texts[3].split()[40:96])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = spark.read.parquet(f"{scratch}/documents.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for stage in (corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark):
            plan = stage(spark, rows, scratch)._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stages_delete_tables_that_nothing_reads_any_more(spark, docs, scratch):
    names = ["near_duplicate_prints", "near_duplicate_sets_once", "near_duplicate_full_sets", "tokens"]
    before = {n: _bytes_stored(spark, n) for n in names}
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    tokens = corpus_pipeline.write_tokens(spark, kept, scratch)
    assert {n: _bytes_stored(spark, n) for n in names} == before
    assert tokens.count() == kept.count() > 0
