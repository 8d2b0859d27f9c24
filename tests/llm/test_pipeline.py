"""All stages of the corpus pipeline over a few made-up documents."""

import random

import corpus_pipeline


def test_copies_leaks_and_junk_go_and_clean_documents_stay(spark, tmp_path):
    choose = random.Random(9)
    words = lambda n: ["".join(choose.choices("abcdefghij", k=6)) for _ in range(n)]
    line = lambda: " ".join(["the", "of", *words(40), "and", "to"])
    texts = {k: f"{line()}\n{line()}\nA line that all of them share\n{line()}" for k in range(1, 13)}
    passage = " ".join(words(20))
    texts |= {20: texts[1], 21: texts[2].replace("the", "a", 1), 22: f"{line()} {passage} {line()}", 23: "too short", 24: None}
    rows = [(k, text, "en", k, "kept") for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines long, n_dropped string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(1, 13))
    cleaned = corpus_pipeline.drop_common_lines(spark, docs, str(tmp_path))
    assert cleaned.drop("text").columns == [c for c in docs.columns if c != "text"]
    assert not cleaned.where("text like '%all of them share%'").count() and {r.n_dropped for r in cleaned.collect()} == {"kept"}
