"""Learned fields: rouble salary and required experience for items that lack them.

Both are Spark ML pipelines trained on the labelled items whose vacancy id is
not a multiple of five; items whose id is a multiple of five are held out to
measure the model.  Every item gets a prediction, and the fitted pipeline is
saved next to the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.experience import experience_years
from jobfeed.functions.ids import lenient_id_cast
from jobfeed.functions.text import fold_title
from jobfeed.operators.cleanse import salary_in_roubles
from jobfeed.plans.common import DEFAULT_RATE_DATE, distinct_items, rates_at
from jobfeed.session import scratch_path

_WORDS = r"[^\p{L}\p{Nd}+#]+"

# Experience classes in years, the values the label rules produce.
EXPERIENCE_CLASSES = [0, 1, 3, 6]


# Tuning folds.  Every version of one vacancy falls in the same fold, so a
# model is never scored on a vacancy it was trained on, as on the held-out ids.
FOLDS = 3


def vacancy_fold() -> F.Column:
    return F.pmod(F.xxhash64("vacancy_id"), F.lit(FOLDS)).cast("int")


def _items_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    items = distinct_items(spark, data_dir).withColumn("vacancy_id", lenient_id_cast(F.col("id")))
    return (items.where(F.col("vacancy_id").isNotNull())
            .withColumn("holdout", F.pmod(F.col("vacancy_id"), F.lit(5)) == 0))


def salary_featurizer() -> Pipeline:
    """Title words, region, employment and experience class to one feature vector."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title_text", outputCol="title_words", pattern=_WORDS),
        CountVectorizer(inputCol="title_words", outputCol="title_vec", minDF=2.0),
        StringIndexer(inputCols=["region", "employment", "experience_class"],
                      outputCols=["region_ix", "employment_ix", "experience_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_ix", "employment_ix", "experience_ix"],
                      outputCols=["region_vec", "employment_vec", "experience_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["title_vec", "region_vec", "employment_vec", "experience_vec"],
                        outputCol="features"),
    ])


def salary_model(seed: int = 7) -> CrossValidator:
    """Ridge regression on the standardised label, its strength chosen by 3-fold cross-validation.

    The range's strongest end shrinks every effect to the mean salary, so a
    sparse or noisy history cannot make the chosen model much worse than that
    mean.  Without standardisation the penalty shrinks rare one-hot
    categories hardest, which is what a sparse title or region needs.
    """
    lr = LinearRegression(featuresCol="features", labelCol="label_z", elasticNetParam=0.0, maxIter=100,
                          standardization=False)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.003, 0.03, 0.3, 3.0]).build()
    return CrossValidator(estimator=lr, estimatorParamMaps=grid,
                          evaluator=RegressionEvaluator(labelCol="label_z", metricName="rmse"),
                          numFolds=FOLDS, foldCol="fold", seed=seed, parallelism=4)


def salary_features(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE) -> DataFrame:
    """Items with a valid id: label (rouble salary, null when none), model inputs, split flags."""
    priced = salary_in_roubles(_items_with_ids(spark, data_dir), rates_at(spark, data_dir, rate_date))
    return (priced.select(
        "vacancy_id", "published_at", "holdout",
        F.col("average_salary").alias("label"),
        F.coalesce(fold_title(F.col("name")), F.lit("")).alias("title_text"),
        F.coalesce(F.trim(F.col("area.name")), F.lit("?")).alias("region"),
        F.coalesce(F.col("employment.name"), F.lit("?")).alias("employment"),
        F.coalesce(experience_years(F.col("experience.name")).cast("string"), F.lit("?")).alias("experience_class"))
        .withColumn("labelled", F.col("label").isNotNull()))


def label_scale(train: DataFrame) -> tuple[float, float]:
    """Mean and standard deviation of the training label (one aggregate)."""
    row = train.agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s")).first()
    return float(row["m"] or 0.0), float(row["s"] or 1.0) or 1.0


def fit_salary_model(train: DataFrame):
    """Featurise once, then tune the regression on the standardised label.

    Returns the fitted pipeline (featuriser plus chosen regression) and the
    label's mean and standard deviation, which map predictions back to roubles.
    """
    mean, std = label_scale(train)
    featurizer = salary_featurizer().fit(train)
    features = (featurizer.transform(train).select("features", "label", vacancy_fold().alias("fold"))
                .withColumn("label_z", (F.col("label") - mean) / std).cache())
    regression = salary_model().fit(features).bestModel
    features.unpersist()
    return PipelineModel(stages=[*featurizer.stages, regression]), mean, std


def predict_salary(fitted, data: DataFrame) -> DataFrame:
    """Adds ``predicted``: the model's salary on the original scale, never negative."""
    model, mean, std = fitted
    return model.transform(data).withColumn(
        "predicted", F.greatest(F.col("prediction") * std + mean, F.lit(0.0)))


def salary_prediction(spark: SparkSession, data_dir: str, rate_date: str = DEFAULT_RATE_DATE,
                      output_root: str | None = None) -> DataFrame:
    """Predicted rouble salary for every item; trained on labelled, non-held-out items.

    Saves the fitted pipeline and the predictions under ``output_root``, those
    of unlabelled items in a partition of their own; returns the stored ones.
    """
    root = (output_root or scratch_path(spark, "salary_model")).rstrip("/")
    data = salary_features(spark, data_dir, rate_date).cache()
    fitted = fit_salary_model(data.where(F.col("labelled") & ~F.col("holdout")))
    fitted[0].write().save(f"{root}/model")
    spark.createDataFrame([(fitted[1], fitted[2])], "label_mean double, label_std double") \
        .write.parquet(f"{root}/label_scale")
    predicted = predict_salary(fitted, data).select("vacancy_id", "published_at", "labelled", "holdout",
                                                   "predicted")
    predicted.write.partitionBy("labelled").parquet(f"{root}/predictions")
    data.unpersist()
    return spark.read.schema(predicted.schema).parquet(f"{root}/predictions").select(predicted.columns)


def experience_featurizer() -> Pipeline:
    """Title and snippet words as two count vectors."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title_text", outputCol="title_words", pattern=_WORDS),
        CountVectorizer(inputCol="title_words", outputCol="title_vec", minDF=2.0),
        RegexTokenizer(inputCol="snippet_text", outputCol="snippet_words", pattern=_WORDS),
        CountVectorizer(inputCol="snippet_words", outputCol="snippet_vec", minDF=2.0, vocabSize=1 << 16),
    ])


def experience_model(seed: int = 7) -> CrossValidator:
    """Multinomial logistic regression over word counts, tuned by grouped cross-validation.

    The grid tries title words alone and with snippet words, at several
    regularisation strengths; the strongest shrink towards the most frequent
    class, so the chosen model is never much worse than that baseline.
    """
    assembler = VectorAssembler(inputCols=["title_vec", "snippet_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="class_ix", family="multinomial",
                            maxIter=20, tol=1e-4)
    grid = (ParamGridBuilder()
            .addGrid(assembler.inputCols, [["title_vec"], ["title_vec", "snippet_vec"]])
            .addGrid(lr.regParam, [0.3, 3.0])
            .build())
    evaluator = MulticlassClassificationEvaluator(labelCol="class_ix", metricName="accuracy")
    return CrossValidator(estimator=Pipeline(stages=[assembler, lr]), estimatorParamMaps=grid,
                          evaluator=evaluator, numFolds=FOLDS, foldCol="fold", seed=seed, parallelism=4)


def experience_classifier(spark: SparkSession, data_dir: str,
                          output_root: str | None = None) -> DataFrame:
    """Predicted experience class (0, 1, 3 or 6 years) for every item.

    Saves the fitted pipeline and the predictions under ``output_root``;
    returns the stored ones.
    """
    root = (output_root or scratch_path(spark, "experience_model")).rstrip("/")
    snippet = F.concat_ws(" ", F.col("snippet.requirement"), F.col("snippet.responsibility"))
    classes = F.array(*[F.lit(c) for c in EXPERIENCE_CLASSES])
    data = (_items_with_ids(spark, data_dir)
            .select("vacancy_id", "published_at", "holdout",
                    experience_years(F.col("experience.name")).alias("label"),
                    F.coalesce(fold_title(F.col("name")), F.lit("")).alias("title_text"),
                    F.lower(snippet).alias("snippet_text"))
            .withColumn("class_ix", F.array_position(classes, F.col("label")).cast("double") - 1)
            .cache())
    train = data.where(F.col("label").isin(EXPERIENCE_CLASSES) & ~F.col("holdout"))
    featurizer = experience_featurizer().fit(train)
    features = (featurizer.transform(train)
                .select("title_vec", "snippet_vec", "class_ix", vacancy_fold().alias("fold")).cache())
    tuned = experience_model().fit(features).bestModel
    features.unpersist()
    model = PipelineModel(stages=[*featurizer.stages, *tuned.stages])
    model.write().save(f"{root}/model")
    (model.transform(data.drop("class_ix"))
     .withColumn("predicted", F.element_at(classes, F.col("prediction").cast("int") + 1))
     .select("vacancy_id", "published_at", "label", "holdout", F.col("predicted").cast("int"))
     .write.parquet(f"{root}/predictions"))
    data.unpersist()
    return spark.read.parquet(f"{root}/predictions")
