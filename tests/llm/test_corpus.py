from pyspark.sql import functions as F

from trastienda.llm.corpus import KEY, select_keyed_texts


def test_texts_with_null_ids_get_unique_keys_despite_32_bit_hash_collisions(spark):
    docs = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert docs.select(F.hash("text")).distinct().count() < 300_000
    assert select_keyed_texts(docs).select(*KEY).distinct().count() == 300_000
