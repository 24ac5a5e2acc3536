"""The stages in turn on documents made up so that each stage has its case."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_its_case(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(3, 8))) for _ in range(900)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))
    shared, item = prose(60), prose(40)
    texts = {i: prose(150) for i in range(1, 30)}
    texts |= {30: "# $ % " * 60, 31: "short text", 32: None, 33: texts[5],
              40: f"{prose(90)} {shared} {prose(90)}", 41: f"{prose(90)} {shared} {prose(90)}",
              50: f"{prose(70)} {item} {prose(70)}"}
    spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in texts.items()],
                          SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        seen[name] = {r["doc_id"] for r in docs.collect()}
        if name == "repeated_passages":
            left = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    plain = set(range(1, 30))
    assert seen["quality_rules"] == plain | {33, 40, 41, 50}
    assert seen["near_duplicates"] == plain | {40, 41, 50}
    assert shared in left[40]["text"] and left[41]["text"] == texts[41].replace(shared + " ", "")
    assert left[41]["n_chars"] == len(left[41]["text"]) and left[7]["text"] == texts[7]
    assert seen["benchmark_text"] == seen["packing"] == plain | {40, 41}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == seen["packing"]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
