"""Revenue earned as service is given, beside revenue billed.

An invoice's revenue is earned evenly over the days of its period.  What is
earned by the end of a day is rounded once, from the start of the period, so a
month's part is the difference of two rounded sums and nothing is lost between
months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.operators.calendar import Period, month_spine, month_start

MONEY = "decimal(18,2)"


def revenue_recognition(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Per month of the period: revenue billed, earned, and billed but not earned yet.

    An invoice gives one row for each month that its service touches.  What
    lies before the period is counted in one month before it.
    """
    before = F.add_months(F.lit(period.first_month), -1)
    last_month = F.lit(period.last_month)
    start, end = F.col("period_start"), F.col("period_end")
    billed_on = F.coalesce("invoice_date", "period_start")
    spread = F.coalesce(start <= end, F.lit(False))
    invoices = invoice_fact.where(billed_on.isNotNull() & (F.col("revenue") != 0)).select(
        "revenue",
        month_start(billed_on).alias("billed_month"),
        F.when(spread, start).otherwise(billed_on).alias("from"),
        F.when(spread, end).otherwise(billed_on).alias("to"),
    )
    clip = lambda month: F.greatest(month, before)

    def earned_by(day):
        """The part earned by the end of a day."""
        days = F.datediff("to", "from") + 1
        elapsed = F.least(F.greatest(F.datediff(day, "from") + 1, F.lit(0)), days)
        return F.round(F.col("revenue") * elapsed / days, 2).cast(MONEY)

    first, last = clip(month_start(F.col("from"))), F.least(clip(month_start(F.col("to"))), last_month)
    touched = invoices.withColumn("month_start", F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))))
    earlier = F.when(F.col("month_start") == before, F.lit(0).cast(MONEY)).otherwise(earned_by(F.date_sub("month_start", 1)))
    earned = touched.select("month_start", F.lit(0).cast(MONEY).alias("billed"), (earned_by(F.last_day("month_start")) - earlier).alias("recognized"))
    billed = invoices.where(F.col("billed_month") <= last_month).select(
        clip(F.col("billed_month")).alias("month_start"), F.col("revenue").alias("billed"), F.lit(0).cast(MONEY).alias("recognized")
    )
    months = month_spine(invoice_fact.sparkSession, period)
    none = F.lit(0).cast(MONEY)
    totals = (
        billed.unionByName(earned)
        .unionByName(months.select("month_start", none.alias("billed"), none.alias("recognized")))
        .groupBy("month_start")
        .agg(F.sum("billed").alias("billed"), F.sum("recognized").alias("recognized"))
    )
    so_far = Window.orderBy("month_start")  # one row a month
    return (
        totals.withColumn("deferred", F.sum(F.col("billed") - F.col("recognized")).over(so_far))
        .where(F.col("month_start") >= F.lit(period.first_month))
        .select("month_start", *(F.col(c).cast(MONEY).alias(c) for c in ("billed", "recognized", "deferred")))
    )
