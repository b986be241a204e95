"""Late-shipment risk: learn from older lines whether a line will take more real
days than scheduled, and score newer lines with a probability.

A Spark ML pipeline (index and one-hot encode the categorical fields, impute
numeric ones, logistic regression) trains and scores on the executors; only
fields known when the order is placed are used as features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_time

# Order lines placed before this time train the model; the rest are scored.
DEFAULT_CUTOFF = dt.datetime(2018, 7, 1)

CATEGORICAL = ["shipping_mode", "order_country", "customer_segment", "category_name", "mode_x_scheduled"]
NUMERIC = ["days_scheduled", "product_price", "discount_rate", "order_month", "order_hour", "order_dow"]


def risk_features(raw: DataFrame) -> DataFrame:
    """Label and order-time features from the raw export; no field known only after shipping."""
    order_ts = parse_order_time("order_date")
    return raw.select(
        "order_item_id", "updated_at",
        order_ts.alias("order_ts"),
        F.when(F.col("days_real").isNotNull() & F.col("days_scheduled").isNotNull(),
               (F.col("days_real") > F.col("days_scheduled")).cast("double")).alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL[:-1]],
        F.concat_ws("|", F.coalesce("shipping_mode", F.lit("(missing)")),
                    F.coalesce(F.col("days_scheduled").cast("string"), F.lit("(missing)"))).alias("mode_x_scheduled"),
        F.col("days_scheduled").cast("double").alias("days_scheduled"),
        F.col("product_price").cast("double").alias("product_price"),
        F.col("discount_rate").cast("double").alias("discount_rate"),
        F.month(order_ts).cast("double").alias("order_month"),
        F.hour(order_ts).cast("double").alias("order_hour"),
        F.dayofweek(order_ts).cast("double").alias("order_dow"),
    )


def _wall_clock(moment: dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal of a naive datetime; no time zone is applied."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=vec + imputed, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_late_risk_model(raw: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> PipelineModel:
    """Fit the pipeline on labelled lines ordered before ``cutoff``."""
    train = risk_features(raw).where(F.col("label").isNotNull() & (F.col("order_ts") < _wall_clock(cutoff)))
    return _pipeline().fit(train)


def score_late_risk(model: PipelineModel, raw: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """One row per distinct (order_item_id, updated_at) ordered at or after ``cutoff``,
    with ``late_probability`` in [0, 1], never NULL.

    Pass a model that was saved and loaded again: one just trained keeps its training summary,
    which holds the session and cannot go to the executors along with counts of written rows.
    """
    rows = (risk_features(raw).where(F.col("order_ts") >= _wall_clock(cutoff))
            .dropDuplicates(["order_item_id", "updated_at"]))
    scored = model.transform(rows)
    return scored.select("order_item_id", "updated_at",
                         vector_to_array("probability")[1].alias("late_probability"))
