"""Product category classification from names and descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS_EXPR = r"regexp_extract_all(lower(concat_ws(' ', nombre, descripcion)), r'\p{L}+', 0) AS words"


def suggest_categories(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Predict a category and confidence for each batch row not in ``products``, using naive Bayes on its text.

    The row's supplied category is returned for comparison only and is not used as a feature.
    """
    new_products = batch.join(products, "producto_id", "left_anti").selectExpr(
        "seq", "producto_id", "categoria_id AS given_categoria_id", _WORDS_EXPR
    )
    if products.isEmpty():
        predictions = new_products.selectExpr(
            "*", "NULL AS suggestion", "0D AS confidence"
        )
    else:
        stages = [
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
            NaiveBayes(smoothing=0.01),
        ]
        model = Pipeline(stages=stages).fit(
            products.selectExpr("string(categoria_id) AS category", _WORDS_EXPR)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="suggestion", labels=model.stages[0].labels
        )
        predictions = label_decoder.transform(model.transform(new_products))
        predictions = predictions.withColumn(
            "confidence", F.array_max(vector_to_array(F.col("probability")))
        )
    return predictions.selectExpr(
        "seq",
        "producto_id",
        "given_categoria_id",
        "bigint(suggestion) AS suggested_categoria_id",
        "confidence",
    )
