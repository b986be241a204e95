"""Approximate statistics within their error budgets, and the risk model's quality."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import approx, risk
from orderlens.plans import tables
from orderlens.sources.records import read_order_records
from tests import fixture


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    exact = {r.country: (r.n, r.d) for r in raw.groupBy(F.col("order_country").alias("country")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d")).collect()}
    got = approx.approx_distinct_customers_by_country(raw).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.country]
        assert r.n_lines == n
        if d == 0:
            assert r.approx_customers == 0
        else:
            assert abs(r.approx_customers - d) <= 0.05 * d


def test_approx_delay_quantiles_rank_error(spark, sf001):
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    values = {}
    for r in raw.where(F.col("days_real").isNotNull()).select("order_country", "days_real").collect():
        values.setdefault(r.order_country, []).append(r.days_real)
    got = approx.approx_delay_quantiles_by_country(raw).collect()
    assert {r.country for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.country])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            assert v in vs
            first, last = vs.index(v) + 1, n - vs[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_late_risk_model_auc_and_scores(spark, sf001, scratch):
    scores = jobs.late_shipment_risk_model(spark, sf001, out_root=scratch)
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    cutoff = F.lit(risk.DEFAULT_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    feats = risk.risk_features(raw).where(F.col("order_ts") >= cutoff)
    expected = feats.select("order_item_id", "updated_at").distinct().count()
    assert scores.count() == expected
    assert scores.select("order_item_id", "updated_at").distinct().count() == expected
    bounds = scores.agg(F.min("late_probability"), F.max("late_probability"),
                        F.count(F.when(F.col("late_probability").isNull(), 1))).first()
    assert bounds[0] >= 0.0 and bounds[1] <= 1.0 and bounds[2] == 0
    labelled = scores.join(feats.select("order_item_id", "updated_at", "label").distinct(),
                           ["order_item_id", "updated_at"]).where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60


def test_late_risk_scores_are_written_after_other_tables(spark, scratch):
    """Tables are counted while they are written; scoring must still reach the executors, and the saved model serve again."""
    rows = fixture.raw_rows()
    # Made-up order times on both sides of the cut-off.
    dated = [r[:-2] + (f"2018-0{6 + i % 2}-15 10:00:00", r[-1]) for i, r in enumerate(rows)]
    spark.createDataFrame(dated, fixture.RAW_SCHEMA).write.parquet(f"{scratch}/order_records.parquet")
    tables.write_table(spark.range(3), scratch, "numbers", "overwrite")
    scores = jobs.late_shipment_risk_model(spark, scratch, out_root=f"{scratch}/out")
    again = risk.score_late_risk(PipelineModel.load(f"{scratch}/out/model"), jobs.order_records(spark, scratch))
    assert scores.count() == len({(r[0], r[4]) for r in dated[1::2]})
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("column", ["days_real", "shipping_date", "order_status", "benefit_per_order",
                                    "sales_per_customer"])
def test_risk_features_use_no_outcome(spark, sf001, column):
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    feature_cols = risk.risk_features(raw).drop("label", "order_item_id", "updated_at").columns
    assert column not in feature_cols
