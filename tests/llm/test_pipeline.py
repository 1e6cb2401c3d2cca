import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from attrition.sources.tables import read_table
from tests.llm.texts import prose


def test_stages_keep_clean_documents_once(spark, sf001, tmp_path):
    labels, docs = read_table(spark, sf001, "labels"), read_table(spark, sf001, "documents")
    good, kept = [docs.join(labels.filter("quality = 1"), "doc_id").count()], []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
        assert left.columns == docs.columns
        docs = left
        good.append(docs.join(labels.filter("quality = 1"), "doc_id").count())
        kept.append(docs.count())
    assert good[2] >= 0.98 * good[0]
    assert docs.join(labels.filter("quality = 0"), "doc_id").count() <= 3
    assert kept[2] < kept[1] and docs.select("text").distinct().count() == kept[2]
    packed = corpus_pipeline.STAGES[3][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == kept[2]


def test_documents_without_or_with_a_shared_key_stay(spark):
    a, b, c, d = (" ".join(prose(s, 60)) for s in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (2, c), (3, d + " end"), (4, None), (None, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (1, c), (1, d), (4, None), (None, None)], key=str)


def test_columns_of_any_name_pass_the_stages(spark, sf0001):
    names = ["good", "_score", "p_good", "rule_stats", "_row", "rule_votes", "document"]
    docs = read_table(spark, sf0001, "documents").withColumns({n: F.lit(n) for n in names})
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001)
        assert docs.select(names).distinct().collect() == [tuple(names)]
    assert stage(spark, docs.limit(0), sf0001).collect() == []


def test_run_packs_what_the_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    docs = read_table(spark, sf0001, "documents")
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
    assert pieces.join(docs, "doc_id", "left_anti").isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_send_few_megabytes_of_text_at_once(spark, sf0001, stage):
    @F.pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, read_table(spark, sf0001, "documents").limit(50), sf0001)
    long = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("word "), 800).alias("text"))
    assert long.select(F.max(batch_bytes("text"))).first()[0] < 4_000_000
