"""The whole corpus pipeline on small invented documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = " ".join(f"question{n}" for n in range(20))


def save_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 2 == 0), 0) for n in range(1, 120)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture
def rows():
    """Good documents have even ids; the credential is made up."""
    words = ["river", "stone", "cloud", "garden", "window", "bread", "table", "summer", "paper", "music"]
    texts = [" ".join(words[(n * k + k * k) % 10] + str(n * k % 97) for k in range(1, 40)) if n % 2 else "### buy $$$ now $$$" for n in range(150)]
    docs = [(n, text, "en", "s") for n, text in enumerate(texts, start=1)]
    return docs + [(1001, texts[1], "en", "s"), (1002, "plain " + ITEM, "en", "s"), (1003, "river stone bread cloud password = abcdef123 summer", "en", "s"),
                   (1004, None, None, None)]


def test_pipeline_on_columns_with_names_of_its_own(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    names = ["good", "id", "text_", "rejected", "dropped", "matches", "key", "fingerprint", "component", "quality", "items"]
    save_tables(spark, tmp_path, docs.select("*", *(F.lit(name).alias(name) for name in names)))
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {n for n in kept if n <= 150} == set(range(2, 151, 2))
    assert 1001 not in kept and 1002 not in kept and "abcdef123" not in kept[1003]["text"]
    assert all(r["good"] == "good" and r["items"] == "items" for r in kept.values())


def test_pipeline_on_no_documents(spark, tmp_path):
    save_tables(spark, tmp_path, spark.createDataFrame([], "doc_id bigint, text string, lang string, source string"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
