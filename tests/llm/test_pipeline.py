"""All stages of the corpus pipeline, one after the other, on made-up and on given tables."""

import random

import corpus_pipeline
from tests.llm import plain


def _tables(spark, folder, documents, benchmark, labels):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_keeps_what_is_clean_and_drops_the_rest(spark, tmp_path):
    r = random.Random(21)
    texts = [plain.prose(r, 80, 5000) for _ in range(60)]
    item = plain.prose(r, 40, 5000)
    texts += [texts[0], texts[1] + " more", f"{texts[2]} {item} end", None, ""]
    documents = plain.table(spark, texts).withColumnsRenamed({"node": "id", "bin": "key"})
    _tables(spark, tmp_path, documents.unionByName(documents.where("doc_id = 5")), [(1, item)], [(0, 1, 0), (1, 1, 1)])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*documents.columns, "shard", "slot"]
    rows = result.collect()
    kept = {x.doc_id for x in rows}
    assert kept.isdisjoint({60, 61, 62}) and all(x.text == texts[x.doc_id] for x in rows)
    assert len({(x.shard, x.slot) for x in rows}) == len(rows)


def test_pipeline_on_empty_tables(spark, tmp_path):
    _tables(spark, tmp_path, plain.table(spark, ["x"]).limit(0), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_with_few_labels_keeps_most_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, documents, base).count() == documents.count()
