"""The stages of the corpus pipeline, each on what the last one kept; all texts are made up for the test."""

import random

import corpus_pipeline

WORDS = ["river", "table", "green", "walk", "seven", "music", "paper", "light", "stone", "bread", "window", "garden", "small", "often", "letter"]


def prose(size):
    return " ".join(a + b for a, b in zip(random.choices(WORDS, k=size), random.choices(WORDS, k=size))).capitalize() + "."


def test_stages_take_effect(spark, tmp_path):
    random.seed(6)
    clean = {i: prose(120) for i in range(150)}
    toxic = {i: prose(60) + " you stupid worthless idiot " * 5 + prose(10) for i in range(200, 240)}
    junk = {i: " ".join([random.choice(WORDS)] * 80) for i in range(300, 310)}
    copies = {400: clean[3], 401: clean[3] + " again.", 402: clean[4]}
    item = prose(40)
    copied = {500: f"{prose(50)} {item} {prose(50)}"}
    rows = [(i, t, "x") for group in (clean, toxic, junk, copies, copied) for i, t in group.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i in toxic)) for i in (*range(100), *range(200, 230))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    encoded = {r.doc_id: len(r.token_ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(encoded) == set(clean) and min(encoded.values()) > 100


def test_odd_rows_have_defined_results(spark, tmp_path):
    random.seed(8)
    item, first, second = prose(60), prose(90), prose(90)
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [
        (1, first, "kept"), (2, first, "copy"), (None, first, "copy without id"), (None, second, "kept, one of two"), (None, second, "kept, one of two"),
        (5, None, "kept"), (6, "", "kept"), (7, " ", "kept"), (8, prose(50), "kept, one of two"), (8, prose(50), "kept, one of two"),
        (None, f"{item} {prose(20)}", "contaminated"), (9, item, "contaminated"), (9, prose(70), "kept"), (10, "x" * 300_000, "kept"),
    ]
    # Columns named like those that the stages work with.
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, version string, component_id int, quality int, _ int")
    fates = lambda df: sorted(r.version for r in df.collect())
    one = corpus_pipeline.one_of_each_group(spark, docs.where("version != 'contaminated' and doc_id is distinct from 9"), str(tmp_path))
    assert one.columns == docs.columns
    assert fates(one) == ["kept"] * 5 + ["kept, one of two"] * 2
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert fates(clean) == sorted(fate for _, _, fate in rows if fate != "contaminated")


def test_empty_tables_and_own_columns(spark, tmp_path):
    random.seed(9)
    documents = "doc_id long, text string, quality int, toxicity string"
    spark.createDataFrame([], documents).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame([(i, prose(60), i, str(i)) for i in range(30)] + [(None, None, None, None), (40, "", 1, "a")], documents)
    for stage in (corpus_pipeline.keep_prose, corpus_pipeline.drop_toxic):
        assert sorted(map(str, stage(spark, docs, str(tmp_path)).collect())) == sorted(map(str, docs.collect()))
