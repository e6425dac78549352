"""A scorecard of early arrears, from what is known when a loan is opened."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions import text
from vintagebook.operators.arrears import current
from vintagebook.operators.history import LATEST_LOAD
from vintagebook.session import shared_dir

LAST_AGE = 6
TEST_COHORTS = 12
TRAIN, TEST, SCORE = "train", "test", "score"
CATEGORIES = ("unit", "branch", "origin", "bucket", "product", "term")
FEATURES = 1 << 12  # places that categories are hashed to, however many there are


def opened_loans(enriched: DataFrame, register: DataFrame, last_age: int = LAST_AGE, test_cohorts: int = TEST_COHORTS) -> DataFrame:
    """A row for each loan seen at age 0: its ``cohort``, its ``part``, whether it
    was ``in_arrears`` by ``last_age``, and what was known of it at opening.

    Cohorts too young to tell are to be scored; of the others, the latest
    ``test_cohorts`` test the model and the rest train it.
    """
    rows = current(enriched.select("numero_credito", "close_date", "cohort", "age", "unit", "branch", "origin",
                                   "bucket", "balance", "is_30_150", *LATEST_LOAD))
    at_opening = F.struct("cohort", "unit", "branch", "origin", "bucket", "balance")
    shared_dir(enriched.sparkSession)
    # All that follows starts from these few columns of each loan, so the closing rows are read once.
    seen = rows.groupBy("numero_credito").agg(
        F.max_by(at_opening, F.when(F.col("age") == 0, F.col("close_date"))).alias("first"),
        F.coalesce(F.bool_or(F.when(F.col("age").between(1, last_age), F.col("is_30_150"))), F.lit(False)).alias("fell"),
        F.max("close_date").alias("last_close")).checkpoint()
    latest = seen.agg(F.trunc(F.max("last_close"), "month")).scalar()
    loans = seen.where("first is not null and numero_credito is not null").select("numero_credito", "first.*", "fell").join(register.select(
        "numero_credito", text.normalize_unit(F.col("producto")).alias("product"), F.col("plazo_meses").cast("string").alias("term")),
        "numero_credito", "left").withColumn("in_arrears", F.when(F.add_months("cohort", last_age) <= latest, F.col("fell")))
    cohorts = loans.where("in_arrears is not null").select("cohort").distinct()  # as many rows as calendar months
    tested = cohorts.select("cohort", (F.row_number().over(Window.orderBy(F.desc("cohort"))) <= test_cohorts).alias("tested"))
    part = F.when(F.col("in_arrears").isNull(), SCORE).when(F.col("tested"), TEST).otherwise(TRAIN)
    return loans.join(F.broadcast(tested), "cohort", "left").select(
        "numero_credito", "cohort", part.alias("part"), "in_arrears",
        F.log1p(F.greatest("balance", F.lit(0)).cast("double")).alias("amount"),
        *(F.coalesce(c, F.lit(config.MISSING_TEXT)).alias(c) for c in CATEGORIES))


def train(loans: DataFrame) -> PipelineModel:
    """A logistic regression on the ``train`` part of ``opened_loans``.

    The model can be stored and read again with Spark's own ``write`` and
    ``load``. It needs a loan to train on.
    """
    known = loans.where(F.col("part") == TRAIN).withColumn("label", F.col("in_arrears").cast("double"))
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="kinds", numFeatures=FEATURES),
        VectorAssembler(inputCols=["kinds", "amount"], outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=60)]).fit(known)


def score(loans: DataFrame, model: PipelineModel) -> DataFrame:
    """Every loan with its ``probability`` of early arrears."""
    return model.transform(loans).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1))).select(
        "numero_credito", "cohort", "part", "in_arrears", "probability")
