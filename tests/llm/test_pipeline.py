"""The corpus pipeline: each stage's decisions take effect in the next one."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("rate", F.lit("own"))
    columns, counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).persist()
        counts[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns
    assert 1000 > counts["quality_rules"] > counts["near_duplicates"] == counts["secrets"] > 500
    assert docs.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_run_and_no_documents(spark, small, documents):
    assert corpus_pipeline.run(spark, small).count() > 0
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.collect() == []
