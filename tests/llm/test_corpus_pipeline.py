"""What the steps of the corpus pipeline hand on."""

import corpus_pipeline


def test_encoded_rows_keep_what_their_ids_decode_to(spark):
    texts = {1: "Hola, ¿qué tal?", 2: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == texts
