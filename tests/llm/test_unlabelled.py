"""The language stage of the corpus pipeline on documents whose language nobody has noted."""

import corpus_pipeline


def test_documents_without_noted_languages_stay(spark):
    texts = ["plain words", "слова", "漢字", None, "", " 12 ...", "é"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert kept.columns == rows.columns
    assert {r["text"] for r in kept.collect()} == {"plain words", "слова", "漢字", "é"}
