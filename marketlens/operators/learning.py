"""Models learned from review texts and app features with Spark ML.

All fitting is distributed: text features are hashed term frequencies (no vocabulary is
collected to the driver), and the solvers run over partitions. Fitted pipelines are saved so
a scoring job can load them without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF, HashingTF, IndexToString, NGram, Normalizer, RegexTokenizer, SQLTransformer,
    StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import is_real_number, parse_numeric
from marketlens.llm.tables import stored
from marketlens.operators.review_reports import LABELS

TEXT = "translated_review"


def usable_text(reviews: DataFrame) -> DataFrame:
    t = F.col(TEXT)
    return reviews.where(t.isNotNull() & (t != "") & (t != "nan"))


def holdout(df: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test): reviews whose id is divisible by ``modulus`` are held out."""
    test = F.col("review_id") % modulus == 0
    return df.where(~test), df.where(test)


def _words() -> RegexTokenizer:
    """Lower-cased maximal runs of letters."""
    return RegexTokenizer(inputCol=TEXT, outputCol="words", pattern=r"\p{L}+", gaps=False,
                          toLowercase=True)


def _term_counts(num_features: int = 1 << 16) -> PipelineModel:
    """Counts of words and word pairs, hashed (for the label classifier)."""
    return PipelineModel(stages=[
        _words(),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
    ])


def fit_sentiment_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression from text to sentiment label, terms weighted by IDF.

    Fitting reads the terms several times, so they are counted once and stored.
    """
    terms = _term_counts()
    counted = stored(terms.transform(train).select("sentiment", "tf"), "sentiment_classifier")
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001,
                            family="multinomial")
    labels, *weights = Pipeline(stages=[indexer, idf, lr]).fit(counted).stages
    return PipelineModel(stages=[labels, *terms.stages, *weights])


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_label.transform(model.transform(reviews))
    return scored.select("review_id", "sentiment", "predicted")


def sentiment_classifier(first: DataFrame, model_path: str) -> DataFrame:
    """Train on non-held-out labeled reviews, save the model, label the held-out ones."""
    labeled = usable_text(first).where(F.col("sentiment").isin(*LABELS)).select(
        "review_id", TEXT, "sentiment")
    train, test = holdout(labeled)
    model = fit_sentiment_classifier(train)
    model.write().overwrite().save(model_path)
    return predict_sentiment(PipelineModel.load(model_path), test)


def polarity_regressor(first: DataFrame, model_path: str) -> DataFrame:
    """Train a linear model of polarity on word shares, save it, predict held-out reviews
    (predictions are clipped to the polarity range [-1, 1])."""
    p = parse_numeric("sentiment_polarity")
    rows = usable_text(first).select("review_id", TEXT, p.alias("polarity")).where(
        is_real_number("polarity"))
    train, test = holdout(rows)
    # Polarity behaves like an average over the words used, so the features are each word's
    # share of the text. The solver keeps a few vectors of the features' size.
    stages = [
        _words(),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=4096),
        Normalizer(inputCol="tf", outputCol="features", p=1.0),
        LinearRegression(featuresCol="features", labelCol="polarity", solver="l-bfgs",
                         regParam=0.0001),
    ]
    model = Pipeline(stages=stages).fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select("review_id", "polarity",
                         F.least(F.greatest(F.col("prediction"), F.lit(-1.0)), F.lit(1.0))
                         .alias("predicted"))


CLUSTER_FEATURES = ["rating", "size", "price", "log_reviews", "average_sentiment_polarity"]


def app_clusters(enriched: DataFrame, model_path: str, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means clusters of catalog apps over standardized rating, size, euro price,
    log review count and mean review polarity (missing values are 0, as published)."""
    rows = enriched.withColumn("log_reviews", F.log1p(F.col("reviews").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(rows)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows)
    return scored.select("app", F.col("cluster").cast("int"), "rating", "size", "price",
                         "reviews", "average_sentiment_polarity")
