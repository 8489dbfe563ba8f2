import os

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert 0.7 * count < docs.count() <= count
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("size(ids) != n_tokens or n_tokens < 3").isEmpty() and not encoded.isEmpty()


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(i, t, None) for i, t in enumerate(["A plain text.", "Ein Text.", "12 + 3", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:2]


def test_only_the_last_table_stays(spark, sf001):
    table = corpus_pipeline.run(spark, sf001).inputFiles()[0].removeprefix("file:").split("/stage-")[0]
    assert [name for name in os.listdir(table) if not name.startswith(".")] == [f"stage-{len(corpus_pipeline.STAGES)}"]
