import random

import corpus_pipeline


def test_copies_with_a_short_last_line_leave_nothing_behind(spark, scratch):
    texts = ["\n".join(" ".join(f"{name}{n}{i}" for i in range(words)) for n, words in enumerate([60, 20, 10])) for name in "ab"]
    rows = [(i, texts[i % 2], len(texts[i % 2])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, "what the benchmark asks")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    cleaned = corpus_pipeline.clean(spark, docs, scratch)
    assert sorted(tuple(r) for r in cleaned.collect()) == rows[:2]
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in docs.collect()) == [0, 1]


def test_run_takes_odd_tables(spark, scratch):
    pick = random.Random(1)
    good, bad = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(20)]
    text = lambda words, n: " ".join(pick.choices(words, k=n))
    rows = [(i, text(good, 60), i, "x") for i in range(150)] + [(200 + i, text(bad, 60), i, None) for i in range(150)]
    asked = text(good, 40)
    rows += [rows[3], rows[3], (3, rows[3][1] + " more", 1, "y")]
    rows += [(400, rows[5][1], 1, "copy"), (401, asked, 1, "benchmark"), (402, text(good, 200_000), 1, "long")]
    rows += [(500, None, None, None), (501, "", 1, "x"), (None, text(good, 60), 1, "x")]
    schema = "doc_id long, text string, n_removed_lines int, `a.b` string"
    labels = [(i, 1, 0) for i in range(150)] + [(200 + i, 0, 1) for i in range(150)] + [(None, 1, 0), (7, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, asked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    made = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect())
    assert made == [-1, *range(150), 402, 500, 501]  # Texts without words are judged as the average text is.


def test_run_takes_empty_tables(spark, scratch):
    for name, schema in [("documents", "text string"), ("labels", "quality int, toxic int"), ("benchmark", "text string")]:
        key = "item_id" if name == "benchmark" else "doc_id"
        spark.createDataFrame([], f"{key} long, {schema}").write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
