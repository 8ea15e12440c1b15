"""Predict product categories from measurements, to reassign sales in the "unknown" category."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log1p, right, when

from marketloom.models.training import training_set, with_features, z_scores
from marketloom.sources.marketplace import Marketplace
from marketloom.sources.schema import INT, PRODUCTS

CATEGORY = "product_category_name"
MEASUREMENTS = [field.name for field in PRODUCTS.fields if field.type == INT]

# Labelled products whose id ends in one of these suffixes are held out to measure accuracy.
TEST_ID_SUFFIXES = ("0", "1", "2")


def assign_split_roles(products: DataFrame) -> DataFrame:
    """Add each product's `role`: unlabelled, test or train."""
    role = (
        when(col(CATEGORY).isNull(), "unlabelled")
        .when(right("product_id", lit(1)).isin(*TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    return products.withColumn("role", role)


def predict_categories(products: DataFrame) -> DataFrame:
    """Add `predicted_category` using a softmax model fitted on the train split's log measurements."""
    train_df = training_set(products.filter(col("role") == "train"), "product_id")
    if train_df.isEmpty():
        return products.withColumn("predicted_category", lit(None).cast("string"))

    features = z_scores(train_df, [log1p(name) for name in MEASUREMENTS])
    indexer = StringIndexer(inputCol=CATEGORY, outputCol="label").fit(train_df)
    classifier = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = classifier.fit(indexer.transform(with_features(train_df, features)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(with_features(products, features)))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category from its seven measurements."""
    products = assign_split_roles(Marketplace.open(spark, data_dir).products)
    return predict_categories(products).select(
        "product_id", "role", CATEGORY, "predicted_category"
    )
