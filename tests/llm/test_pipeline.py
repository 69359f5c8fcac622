"""The stages on rows whose ids are null or repeated. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline


def test_every_row_gets_its_own_verdict(spark, scratch):
    passage = " ".join(f"item{k}" for k in range(12))
    copied, clean, other = (" ".join(f"{name}{k}" for k in range(30)) for name in ("copied", "clean", "other"))
    rows = [(None, copied), (7, copied), (7, copied), (3, copied), (None, f"x {passage} y"), (5, f"{passage} z"), (5, clean), (None, other)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(3, 1), (5, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    free = corpus_pipeline.remove_benchmark_documents(spark, docs, scratch)
    assert Counter(map(tuple, free.collect())) == Counter([*rows[:4], *rows[6:]])
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert Counter(map(tuple, single.collect())) == Counter(rows[3:])
    good = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert good.columns == docs.columns and not Counter(map(tuple, good.collect())) - Counter(rows)
