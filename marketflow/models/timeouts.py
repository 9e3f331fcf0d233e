"""Predict the probability that a request times out, using features available at send time.

The model is a logistic regression on the reply topic, the record key, the hour and the volume.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from marketflow.functions.clock import HOUR, time_bucket_id, utc_date
from marketflow.functions.trade_json import decode_trade
from marketflow.models.holdout import TEST_DAYS, in_test_period
from marketflow.operators import submissions
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.staging import stage

_CATEGORICAL_FEATURES = ["reply_topic", "record_key", "hour_of_day"]
_FEATURES = [*_CATEGORICAL_FEATURES, "size"]
# Feature hashing bounds the model size, and unseen keys have no effect on the prediction.
_NUM_HASHED_FEATURES = 1 << 14
# Precision of the Gaussian prior on each coefficient. Shrinks the effect of rare keys towards zero.
_PRIOR_PRECISION = 4.0


def build_request_features(trade_log: DataFrame) -> DataFrame:
    """Build the features for each request. ``size`` is ``log10(volume / 100)``, clipped and binned."""
    volume_sql = "if(well_formed, least(greatest(volume, 1), 100000), 100)"
    return decode_trade(submissions.extract_requests(trade_log)).select(
        *submissions.CORRELATION_KEY,
        "seq",
        "ts",
        "record_key",
        pmod(time_bucket_id(HOUR), lit(24)).alias("hour_of_day"),
        expr(f"rint(4 * log10({volume_sql})) / 4 - 2").alias("size"),
    )


def predict_timeout_risk(
    trade_log: DataFrame, reply_log: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the actual outcome and predicted timeout risk of each request in the test period."""
    reply_times = submissions.extract_replies(reply_log).drop("record_key", "body")
    requests, replies = run_in_parallel(
        trade_log.sparkSession,
        lambda: stage(build_request_features(trade_log).distinct()),
        lambda: stage(reply_times.distinct()),
    )
    timed_out = expr("status = 'timed_out'").alias("timed_out")
    outcomes = submissions.match_replies(requests, replies)
    examples = stage(
        outcomes.select("seq", utc_date().alias("date"), *_FEATURES, timed_out)
    )
    is_test = in_test_period(examples, "date", test_days)
    predictions = score_requests(examples.filter(~is_test), examples.filter(is_test))
    return predictions.select("seq", "timed_out", "risk")


def score_requests(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Fit a model on ``training``, labelled by ``timed_out``, and add ``risk`` to ``requests``."""
    # Aggregate identical examples into one weighted row so each optimiser pass reads fewer rows.
    weighted = training.groupBy(*_FEATURES, expr("double(timed_out) AS label")).count()
    weighted = stage(weighted.sortWithinPartitions(*weighted.columns))
    total, timeouts = (
        weighted.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if timeouts in (0, total):
        return requests.withColumn("risk", lit((timeouts + 1) / (total + 2)))

    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / total,
        standardization=False,
        maxIter=30,
    )
    model = regression.fit(hasher.transform(weighted))
    predictions = model.transform(hasher.transform(requests))
    return predictions.select(
        *requests.columns, vector_to_array("probability")[1].alias("risk")
    )
