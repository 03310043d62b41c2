"""The chance that a live subscription churns in the coming month, learnt from the months before.

Every month of the past gives one example for each subscription live when it
opened: what was known on that day, and whether the subscription ended in the
month.  Examples that look alike are counted together, so the regression runs
over a small table whatever the number of subscriptions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.functions.dates import utc_wallclock
from saaslens.operators.calendar import Period, month_start
from saaslens.operators.joins import join_groups
from saaslens.plans.survival import DAYS_A_MONTH, opening_subscriptions
from saaslens.session import scratch_path

RECENT_DAYS = 28
LONG_PERIOD = 45  # days; invoices for longer periods are not monthly ones
PLAN_EXAMPLES = 50  # as many examples of the overall rate are added to each plan's own
FEATURES = ("plan_risk", "renews", "is_new", "activity")


def _long_billing(invoice_fact: DataFrame) -> DataFrame:
    """Subscriptions billed for several months at once: since when that is known, and for how many."""
    days = F.datediff("period_end", "period_start") + 1
    billed_on = F.coalesce("invoice_date", "period_start")
    long = invoice_fact.where((days >= LONG_PERIOD) & F.col("subscription_id").isNotNull())
    first = F.min(F.struct(billed_on.alias("known_on"), F.round(days / DAYS_A_MONTH).cast("int").alias("months")))
    return long.groupBy("subscription_id").agg(first.alias("long"))


def _recent_activity(stg_events: DataFrame) -> DataFrame:
    """Per user and month, the active days among the last days before it, as far as events had arrived by then."""
    day = F.to_date("event_date")
    opens = F.add_months(month_start(day), 1)
    recent = (day >= F.date_sub(opens, RECENT_DAYS)) & (utc_wallclock("received_at") < opens)
    return (
        stg_events.where(F.col("user_id").isNotNull() & recent)
        .select("user_id", opens.alias("month_start"), day.alias("day"))
        .distinct()
        .groupBy("user_id", "month_start")
        .agg(F.count(F.lit(1)).alias("active_days"))
    )


def _described(opening: DataFrame, invoice_fact: DataFrame, stg_events: DataFrame) -> DataFrame:
    """What is known of each live subscription on the day its month opens, in coarse steps."""
    ended = F.months_between("month_start", month_start(F.col("start_date"))).cast("int")
    known = F.coalesce(F.col("long.known_on") < F.col("month_start"), F.lit(False))
    cycle = F.when(known, F.col("long.months")).otherwise(1)
    return (
        opening.join(_long_billing(invoice_fact), "subscription_id", "left")
        .join(_recent_activity(stg_events), ["user_id", "month_start"], "left")
        .select(
            "subscription_id",
            "plan_id",
            "churned",
            (ended % cycle == 0).cast("double").alias("renews"),
            (F.datediff("month_start", "start_date") < 30).cast("double").alias("is_new"),
            F.floor(F.log2(1 + F.coalesce("active_days", F.lit(0)))).cast("double").alias("activity"),
        )
    )


def _log_odds(rate: F.Column) -> F.Column:
    return F.log(rate / (1 - rate))


def churn_forecast(
    subscription_fact: DataFrame, invoice_fact: DataFrame, stg_events: DataFrame, month: date, period: Period
) -> DataFrame:
    """(subscription_id, churn_probability, churned) of the subscriptions live when `month` opens.

    Only ends dated before the month are taken from the past; all other
    subscriptions count as live.  Without examples, every probability is a half.
    """
    past_end = F.when((F.col("status") == "CHURNED") & (F.col("end_date") < F.lit(month)), F.col("end_date"))
    coming = opening_subscriptions(subscription_fact, Period(month, month))
    known = subscription_fact.withColumn("churn_date", past_end)
    past = opening_subscriptions(known, Period(period.first_day, month - timedelta(days=1)))
    counted = (
        _described(past, invoice_fact, stg_events)
        .groupBy("plan_id", *FEATURES[1:])
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("ended"))
    )
    spark, path = counted.sparkSession, scratch_path(counted.sparkSession, "churn-examples")
    counted.write.parquet(path)  # read several times below
    examples = spark.read.schema(counted.schema).parquet(path)
    n, ended = examples.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("ended"), F.lit(0))).first()
    rate = (ended + 1) / (n + 2)
    plan_rate = (F.sum("ended") + rate * PLAN_EXAMPLES) / (F.sum("n") + PLAN_EXAMPLES)
    plans = examples.groupBy("plan_id").agg(_log_odds(plan_rate).alias("plan_risk"))
    # One more example of the overall rate for each kind keeps rare kinds from certainty.
    kinds = join_groups(examples, plans, ["plan_id"]).select(*FEATURES, "n", "ended")
    average = spark.range(1).select(
        _log_odds(F.lit(rate)).alias("plan_risk"), *(F.lit(0.0).alias(f) for f in FEATURES[1:]), F.lit(0).alias("n"), F.lit(0).alias("ended")
    )
    outcomes = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("ended") + rate).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("ended") + 1 - rate).alias("weight")),
    ))
    weighted = kinds.unionByName(average).select(*FEATURES, outcomes.alias("o")).select(*FEATURES, "o.*")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(weighted)
    model = LogisticRegression(weightCol="weight", maxIter=100).fit(table)
    described = join_groups(_described(coming, invoice_fact, stg_events), plans, ["plan_id"], "left").withColumn(
        "plan_risk", F.coalesce("plan_risk", _log_odds(F.lit(rate)))
    )
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        score = score + weight * F.col(name)
    return described.select("subscription_id", (1 / (1 + F.exp(-score))).alias("churn_probability"), "churned")
