"""All stages of the corpus pipeline one after another on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_build_on_one_another(spark, prose, tmp_path):
    # "grobnik" is a made-up insult and the password is invented for the test
    rows = [(i, prose(i, 30) + (" grobnik" if i % 4 == 0 else " password=abcdefgh123"), "en", "ab"[i % 2], 0) for i in range(80)]
    rows += [(100 + i, rows[i][1], "en", "a", 0) for i in range(8)] + [(200, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        counts.append(docs.count())
        assert number == 4 or docs.columns == columns
        if number == 2:
            assert not docs.where("text like '%abcdefgh123%'").count()
    assert counts[:3] == [67, 61, 61] and counts[3] == counts[4] > 61
