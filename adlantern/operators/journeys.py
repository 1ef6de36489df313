"""What ads lead to: credit of creatives along users' journeys, and purchases by number of ads seen.

A journey is the sequence of creatives that one user saw of one advertiser, up to the first attributed
purchase if there is one. Impressions without a time come first.

Creatives share the credit for purchases by their *removal effect*: how much less likely a purchase would be, in the
Markov chain of observed steps, if every step into the creative ended the journey without one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlantern.functions.keys import join_null_safe
from adlantern.functions.timeutil import floor_div
from adlantern.schemas import PAIR

PURCHASE = "purchase"
# States of the chain beside the creatives, whose ids are 32-bit numbers. A null creative is one of its own, after all others.
NO_CREATIVE, START, BOUGHT, LEFT = 1 << 40, -(1 << 40), 1 << 41, 1 << 42
DAY = 86400


def first_purchases(annotated: DataFrame) -> DataFrame:
    """Time of the first attributed purchase of each user and advertiser that has one."""
    bought = annotated.where(F.col("attributed") & (F.col("event_type") == PURCHASE))
    return bought.groupBy(*PAIR).agg(F.min("timestamp").alias("bought_at"))


def _before_purchase(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    joined = join_null_safe(impressions, purchases, PAIR, "left")
    return joined.where("bought_at is null or timestamp is null or timestamp <= bought_at")


def steps(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """How often journeys of an advertiser step from one state to the next: ``advertiser_id, source, target, steps``.

    Journeys are followed day by day, and the days of a journey are then linked by their first and last creative, so a user
    who sees ads all the time fills no task.
    """
    creative = F.coalesce(F.col("creative_id").cast("long"), F.lit(NO_CREATIVE))
    shown = impressions.select(*PAIR, "timestamp", creative.alias("creative")).distinct()
    shown = _before_purchase(shown, purchases).withColumn("day", floor_div("timestamp", DAY)).withColumn("at", F.struct("timestamp", "creative"))
    within = Window.partitionBy(*PAIR, "day").orderBy("timestamp", "creative")
    inner = shown.select("advertiser_id", F.col("creative").alias("source"), F.lead("creative").over(within).alias("target")).where("target is not null")
    days = shown.groupBy(*PAIR, "day").agg(
        F.min_by("creative", "at").alias("first"), F.max_by("creative", "at").alias("last"), F.first("bought_at").alias("bought_at")
    )
    journey = Window.partitionBy(*PAIR).orderBy("day")
    end = F.when(F.col("bought_at").isNotNull(), BOUGHT).otherwise(LEFT).cast("long")
    linked = days.select(
        "advertiser_id",
        F.when(F.row_number().over(journey) == 1, F.struct(F.lit(START).alias("source"), F.col("first").alias("target"))).alias("entry"),
        F.struct(F.col("last").alias("source"), F.coalesce(F.lead("first").over(journey), end).alias("target")).alias("exit"),
    )
    outer = linked.select("advertiser_id", F.explode(F.array("entry", "exit")).alias("step")).where("step is not null").select("advertiser_id", "step.*")
    return inner.unionByName(outer).groupBy("advertiser_id", "source", "target").agg(F.count("*").alias("steps"))


def removal_effects(edges: pd.DataFrame) -> pd.DataFrame:
    """Removal effect and credit of each creative of one advertiser, from its steps. Nothing if nobody bought."""
    sales = edges.loc[edges["target"] == BOUGHT, "steps"].sum()
    if not sales:
        return pd.DataFrame({"creative": [], "removal_effect": [], "credit": []})
    states = np.unique(edges["source"])  # START is the smallest
    chain = np.zeros((len(states), len(states)))
    buys = np.zeros(len(states))
    source = np.searchsorted(states, edges["source"])
    share = edges["steps"].to_numpy(float) / np.bincount(source, weights=edges["steps"])[source]
    inner = edges["target"].to_numpy() < BOUGHT
    chain[source[inner], np.searchsorted(states, edges["target"][inner])] = share[inner]
    bought = edges["target"].to_numpy() == BOUGHT
    buys[source[bought]] = share[bought]
    visits = np.linalg.inv(np.eye(len(states)) - chain)  # expected visits from one state to another
    reach = visits @ buys  # chance of a purchase from each state
    # Purchases lost are those that go through the creative: the chance to get there, times that to buy from there.
    effect = (visits[0] / visits.diagonal() * reach / reach[0])[1:]
    return pd.DataFrame({"creative": states[1:], "removal_effect": effect, "credit": sales * effect / effect.sum()})


def creative_credit(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """``advertiser_id, creative_id, removal_effect, credit``. A task holds the steps between the creatives of one advertiser."""
    # An advertiser travels as text, so that a null stays apart and numbers stay whole.
    found = (
        steps(impressions, purchases)
        .select(F.coalesce(F.col("advertiser_id").cast("string"), F.lit("")).alias("advertiser"), "source", "target", "steps")
        .groupBy("advertiser")
        .applyInPandas(
            lambda key, edges: removal_effects(edges).assign(advertiser=key[0]), "advertiser string, creative long, removal_effect double, credit double"
        )
    )
    creative = F.when(F.col("creative") != NO_CREATIVE, F.col("creative")).cast("int")
    return found.select(F.expr("try_cast(advertiser as int)").alias("advertiser_id"), creative.alias("creative_id"), "removal_effect", "credit")


def frequency_response(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per advertiser and number of ads seen: ``users`` who saw so many or more, ``buyers`` who bought at just that number."""
    seconds = impressions.groupBy(*PAIR, "timestamp").agg(F.count("*").alias("ads"))
    users = _before_purchase(seconds, purchases).groupBy(*PAIR).agg(F.sum("ads").alias("ads_seen"), F.first("bought_at").alias("bought_at"))
    counts = users.groupBy("advertiser_id", "ads_seen").agg(F.count("*").alias("here"), F.count("bought_at").alias("buyers"))
    # One row per number of ads.
    more = Window.partitionBy("advertiser_id").orderBy(F.desc("ads_seen"))
    reached = counts.withColumn("users", F.sum("here").over(more))
    return reached.select("advertiser_id", "ads_seen", "users", "buyers", (F.col("buyers") / F.col("users")).alias("purchase_rate"))
