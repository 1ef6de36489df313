"""How likely each user is to purchase from an advertiser in the coming week.

Activity before a moment, counted over the last days and weeks, predicts purchases in the week after it. The model is
a logistic regression that learns from the last full week: activity before that week, and who purchased in it. Then it
scores activity up to now. Nothing after ``now`` is read.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlantern.schemas import KNOWN_EVENT_TYPES, PAIR

DAY = 86400
WEEK = 7 * DAY
# Activity is counted over these last days.
RECENT = (1, 3, 7, 14)
IMPRESSION = "impression"
KINDS = (*KNOWN_EVENT_TYPES, IMPRESSION)


def activity(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Rows of both logs by pair, time and ``kind``: an event type, or an impression. Rows without pair or time are left out."""
    rows = events.select(*PAIR, "timestamp", F.col("event_type").alias("kind"))
    rows = rows.unionByName(impressions.select(*PAIR, "timestamp", F.lit(IMPRESSION).alias("kind")))
    return rows.where("user_id is not null and advertiser_id is not null and timestamp is not null")


def features(rows: DataFrame, now: int) -> DataFrame:
    """One row per pair active before ``now``, with the logarithm of its counts and of the time since each kind of activity."""
    age = F.lit(now).cast("double") - F.col("timestamp")
    columns = {}
    for kind in KINDS:
        own = F.col("kind") == kind
        for days in RECENT:
            columns[f"{kind}_{days}"] = F.log1p(F.count(F.when(own & (age <= days * DAY), 1)))
        # Without such activity, it counts as four weeks ago.
        columns[f"{kind}_age"] = F.log1p(F.least(F.coalesce(F.min(F.when(own, age)), F.lit(4.0 * WEEK)), F.lit(4.0 * WEEK)) / DAY)
    found = rows.where(F.col("timestamp") < now).groupBy(*PAIR).agg(*[c.alias(name) for name, c in columns.items()])
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(found).select(*PAIR, "features")


def purchase_propensity(events: DataFrame, impressions: DataFrame, now: int) -> DataFrame:
    """``user_id, advertiser_id, score``: the chance of a purchase in the week from ``now``, for pairs active before."""
    rows = activity(events, impressions).where(F.col("timestamp") < now)
    bought = rows.where((F.col("kind") == "purchase") & (F.col("timestamp") >= now - WEEK)).select(*PAIR).distinct()
    known = features(rows, now - WEEK).join(bought.withColumn("label", F.lit(1.0)), list(PAIR), "left").fillna(0.0, "label")
    scored = features(rows, now)
    if known.select("label").distinct().count() < 2:  # nothing to tell apart: all pairs get the share that purchased
        share = known.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return scored.select(*PAIR, F.lit(share).alias("score"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(known)
    return model.transform(scored).select(*PAIR, vector_to_array("probability")[1].alias("score"))
