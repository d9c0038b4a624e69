import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    first = dict(corpus_pipeline.STAGES)["quality rules"](spark, docs, tables)
    assert first.columns == docs.columns and first.dtypes == docs.dtypes
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert 0.5 * docs.count() < result.count() < docs.count()


def test_filters_keep_columns_of_any_name(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    names = ["_row", "row", "doc", "_host", "host", "rejected", "n", "_n", "kept", "spans", "rules", "a.b"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({name: F.lit(name) for name in names if "." not in name})
    docs = docs.select("*", F.lit("a.b").alias("a.b"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes, name
        assert kept.distinct().count() > 100 and kept.first()[-len(names):] == tuple(names), name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
