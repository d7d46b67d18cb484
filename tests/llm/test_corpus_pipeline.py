"""All stages of the corpus pipeline, on documents made up here."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, source string, Shard string, row int"


def prose(seed, count=400):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", range(12, 0, -1), k=draw.randint(2, 7))) for _ in range(count))


def test_each_stage_takes_what_it_should(spark, tmp_path):
    item = prose(900, 40)
    texts = {i: prose(i) for i in range(40)} | {
        40: prose(1), 41: f"{prose(41)} {item} {prose(42)}", 42: "too short", 43: "again and again " * 200, 44: "", 45: None,
    }
    rows = [(i, text, "one", "own", 1) for i, text in texts.items()] + [(None, prose(100 + i), "one", None, 1) for i in range(5)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "source", "row", "shard", "slot"]
    # one source, so the mix takes every document once
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found.collect()) == [(False, i) for i in range(40)] + [(True, 0)] * 5
    assert {r["shard"] for r in found.collect()} == set(range(corpus_pipeline.SHARDS))


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
