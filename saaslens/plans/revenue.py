"""Revenue metrics: MRR and its movements, lifetime value, ARPPU, refunds, failures.

Recurring revenue comes from paid invoices with a positive amount.  An
invoice covers every month whose last day lies inside its (inclusive)
billing period; a yearly invoice is spread evenly over the months it covers:
its monthly term is ``amount / n`` rounded half away from zero to cents, with
``n = max(1, round(days / 30.4375))``.  Months are generated per invoice with
``sequence`` and clipped to the reporting period, so the expansion is at most
one row per covered month, never a join against a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import ratio
from saaslens.operators.calendar import Period, month_spine
from saaslens.plans.marts import with_marts
from saaslens.plans.sql_rules import ratio_sql

MONEY = "decimal(18,2)"
AVERAGE_MONTH_DAYS = 30.4375


def _zero():
    return F.lit(0).cast(MONEY)


def _paid(inv: DataFrame) -> DataFrame:
    return inv.where(F.col("is_paid") & (F.col("amount") > 0))


def mrr_terms(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """(invoice_id, user_id, plan_id, month_start, term) for every month an invoice covers."""
    ps, pe = F.col("period_start"), F.col("period_end")
    days = F.datediff(pe, ps) + 1
    n = F.greatest(F.lit(1), F.round(days / AVERAGE_MONTH_DAYS).cast("int"))
    first = F.trunc(ps, "month")
    last = F.when(F.last_day(pe) == pe, F.trunc(pe, "month")).otherwise(
        F.add_months(F.trunc(pe, "month"), -1)
    )
    lo = F.greatest(first, F.lit(period.first_month))
    hi = F.least(last, F.lit(period.last_month))
    covered = _paid(invoice_fact).where(ps.isNotNull() & pe.isNotNull() & (ps <= pe))
    return (
        covered.select(
            "invoice_id",
            "user_id",
            "plan_id",
            F.round(F.col("amount") / n, 2).cast(MONEY).alias("term"),
            lo.alias("lo"),
            hi.alias("hi"),
        )
        .where(F.col("lo") <= F.col("hi"))
        .select(
            "invoice_id",
            "user_id",
            "plan_id",
            "term",
            F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        )
    )


def mrr_monthly(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Monthly recurring revenue for every month of the period (0.00 when none)."""
    spark = invoice_fact.sparkSession
    totals = mrr_terms(invoice_fact, period).groupBy("month_start").agg(F.sum("term").alias("mrr"))
    return month_spine(spark, period).join(totals, "month_start", "left").select(
        "month_start", F.coalesce(F.col("mrr"), _zero()).cast(MONEY).alias("mrr")
    )


def mrr_growth(mrr: DataFrame) -> DataFrame:
    """Month-over-month change and growth rate of a monthly MRR series."""
    w = Window.orderBy("month_start")  # one row per month: a tiny series
    prev = F.lag("mrr").over(w)
    return mrr.select("month_start", "mrr", prev.alias("prev_mrr")).select(
        "month_start",
        "mrr",
        "prev_mrr",
        (F.col("mrr") - F.col("prev_mrr")).cast(MONEY).alias("mrr_change"),
        ratio(F.col("mrr") - F.col("prev_mrr"), F.col("prev_mrr")).alias("growth_rate"),
    )


def mrr_by_plan(invoice_fact: DataFrame, plan_dim: DataFrame, period: Period) -> DataFrame:
    """MRR per month and plan of the plan dimension (0.00 when none)."""
    totals = (
        mrr_terms(invoice_fact, period)
        .where(F.col("plan_id").isNotNull())
        .groupBy("month_start", "plan_id")
        .agg(F.sum("term").alias("mrr"))
    )
    grid = plan_dim.select(
        "plan_id",
        "plan_name",
        F.explode(
            F.sequence(F.lit(period.first_month), F.lit(period.last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    )
    return grid.join(totals, ["month_start", "plan_id"], "left").select(
        "month_start", "plan_id", "plan_name", F.coalesce("mrr", _zero()).cast(MONEY).alias("mrr")
    )


def mrr_movements(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """The MRR bridge: new, expansion, contraction and churned MRR per month.

    Each user's MRR in a month is compared with the previous month through an
    equi-join on (user, month) against the series shifted by one month.
    """
    spark = invoice_fact.sparkSession
    user_mrr = (
        mrr_terms(invoice_fact, period)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "month_start")
        .agg(F.sum("term").alias("cur"))
    )
    prev = user_mrr.select(
        "user_id", F.add_months("month_start", 1).alias("month_start"), F.col("cur").alias("prev")
    )
    both = user_mrr.join(prev, ["user_id", "month_start"], "full_outer").select(
        "month_start", F.coalesce("cur", _zero()).alias("cur"), F.coalesce("prev", _zero()).alias("prev")
    )
    cur, prv = F.col("cur"), F.col("prev")
    moves = both.groupBy("month_start").agg(
        F.sum(F.when((prv == 0) & (cur > 0), cur).otherwise(_zero())).alias("new_mrr"),
        F.sum(F.when((prv > 0) & (cur > prv), cur - prv).otherwise(_zero())).alias("expansion_mrr"),
        F.sum(F.when((cur > 0) & (prv > cur), prv - cur).otherwise(_zero())).alias("contraction_mrr"),
        F.sum(F.when((prv > 0) & (cur == 0), prv).otherwise(_zero())).alias("churned_mrr"),
    )
    months = month_spine(spark, period).where(F.col("month_start") > F.lit(period.first_month))
    out = months.join(moves, "month_start", "left").select(
        "month_start",
        *[F.coalesce(c, _zero()).cast(MONEY).alias(c) for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")],
    )
    return out.withColumn(
        "net_change",
        (F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")).cast(MONEY),
    )


def ltv_by_plan(invoice_fact: DataFrame, plan_dim: DataFrame) -> DataFrame:
    """Realised lifetime value: plan revenue over the plan's distinct paying users."""
    per_plan = (
        invoice_fact.where(F.col("plan_id").isNotNull())
        .groupBy("plan_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_distinct(
                F.when(F.col("is_paid") & (F.col("amount") > 0), F.col("user_id"))
            ).alias("payers"),
        )
    )
    return (
        plan_dim.select("plan_id", "plan_name")
        .join(per_plan, "plan_id", "left")
        .select(
            "plan_id",
            "plan_name",
            F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
            F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
        )
        .withColumn("ltv", ratio("revenue", "payers"))
    )


def _monthly(invoice_fact: DataFrame, period: Period, aggs) -> DataFrame:
    spark = invoice_fact.sparkSession
    per_month = (
        invoice_fact.where(F.col("invoice_month").isNotNull())
        .groupBy(F.col("invoice_month").alias("month_start"))
        .agg(*aggs)
    )
    return month_spine(spark, period).join(per_month, "month_start", "left")


def arppu_monthly(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Revenue per paying user for each invoice month."""
    paid = F.col("is_paid") & (F.col("amount") > 0)
    m = _monthly(
        invoice_fact,
        period,
        [
            F.sum("revenue").alias("revenue"),
            F.count_distinct(F.when(paid, F.col("user_id"))).alias("paying_users"),
        ],
    )
    return m.select(
        "month_start",
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"),
        F.coalesce("paying_users", F.lit(0)).cast("bigint").alias("paying_users"),
    ).withColumn("arppu", ratio("revenue", "paying_users"))


def refunds_by_month(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Gross revenue, refunds and net revenue per invoice month."""
    paid = invoice_fact.where(F.col("is_paid") & F.col("amount").isNotNull())
    a = F.col("amount")
    m = _monthly(
        paid,
        period,
        [
            F.sum(F.when(a > 0, a).otherwise(_zero())).alias("gross_revenue"),
            F.count_if(a < 0).alias("refund_count"),
            (-F.sum(F.when(a < 0, a).otherwise(_zero()))).alias("refund_amount"),
        ],
    )
    out = m.select(
        "month_start",
        F.coalesce("gross_revenue", _zero()).cast(MONEY).alias("gross_revenue"),
        F.coalesce("refund_count", F.lit(0)).cast("bigint").alias("refund_count"),
        F.coalesce("refund_amount", _zero()).cast(MONEY).alias("refund_amount"),
    )
    return out.withColumn(
        "net_revenue", (F.col("gross_revenue") - F.col("refund_amount")).cast(MONEY)
    ).withColumn("refund_share", ratio("refund_amount", "gross_revenue"))


def payment_failure_rate(invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Share of issued (positive) invoices that are unpaid, per invoice month."""
    issued = invoice_fact.where(F.col("amount") > 0)
    m = _monthly(
        issued,
        period,
        [
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(~F.col("is_paid")).alias("unpaid"),
            F.count_if(F.col("is_paid").isNull()).alias("unknown_status"),
        ],
    )
    return m.select(
        "month_start",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("invoices", "unpaid", "unknown_status")],
    ).withColumn("failure_rate", ratio("unpaid", "invoices"))


def cohort_revenue_curve(user_dim: DataFrame, invoice_fact: DataFrame, period: Period) -> DataFrame:
    """Cumulative revenue per user of monthly signup cohorts by months since signup."""
    last = F.lit(period.last_month)
    users = user_dim.where(F.col("signup_date").isNotNull()).select(
        "user_id", F.trunc("signup_date", "month").alias("cohort_month")
    ).where(F.col("cohort_month") <= last)
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = sizes.select(
        "cohort_month",
        "cohort_users",
        F.explode(
            F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
        ).alias("month_offset"),
    )
    per_user_month = (
        invoice_fact.where(F.col("invoice_month").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "invoice_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue = (
        per_user_month.join(users, "user_id")
        .where((F.col("invoice_month") >= F.col("cohort_month")) & (F.col("invoice_month") <= last))
        .groupBy(
            "cohort_month",
            F.months_between("invoice_month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        grid.join(revenue, ["cohort_month", "month_offset"], "left")
        .withColumn("revenue", F.coalesce("revenue", _zero()).cast(MONEY))
        .withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(MONEY))
        .select(
            "cohort_month",
            F.col("month_offset").cast("int"),
            F.col("cohort_users").cast("bigint"),
            "revenue",
            "cumulative_revenue",
            ratio("cumulative_revenue", "cohort_users").alias("revenue_per_user"),
        )
    )


def _month_spine_sql(period: Period) -> str:
    return (
        f"(SELECT CAST(m AS DATE) AS month_start FROM range(DATE '{period.first_month}', "
        f"DATE '{period.last_month}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))"
    )


def mrr_terms_sql(period: Period) -> str:
    return f"""
SELECT i.invoice_id, i.user_id, i.plan_id, m.month_start,
       round(i.amount / greatest(1, round((datediff('day', i.period_start, i.period_end) + 1) / 30.4375)), 2) AS term
FROM fact_invoice i JOIN {_month_spine_sql(period)} m
  ON last_day(m.month_start) BETWEEN i.period_start AND i.period_end
WHERE i.is_paid AND i.amount > 0 AND i.period_start <= i.period_end
"""


def mrr_monthly_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.month_start, CAST(coalesce(sum(t.term), 0) AS DECIMAL(18,2)) AS mrr
FROM {_month_spine_sql(period)} s LEFT JOIN ({mrr_terms_sql(period)}) t USING (month_start)
GROUP BY s.month_start
""")


def ltv_by_plan_sql() -> str:
    return with_marts(f"""
SELECT p.plan_id, p.plan_name, CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       coalesce(r.payers, 0) AS payers, {ratio_sql('coalesce(r.revenue, 0)', 'coalesce(r.payers, 0)')} AS ltv
FROM dim_plan p LEFT JOIN (
  SELECT plan_id, sum(revenue) AS revenue,
         count(DISTINCT CASE WHEN is_paid AND amount > 0 THEN user_id END) AS payers
  FROM fact_invoice WHERE plan_id IS NOT NULL GROUP BY plan_id) r USING (plan_id)
""")


def refunds_by_month_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.month_start,
  CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(18,2)) AS gross_revenue,
  count(CASE WHEN amount < 0 THEN 1 END) AS refund_count,
  CAST(-coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(18,2)) AS refund_amount,
  CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) + coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(18,2)) AS net_revenue,
  {ratio_sql('-coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)', 'coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0)')} AS refund_share
FROM {_month_spine_sql(period)} s
LEFT JOIN (SELECT * FROM fact_invoice WHERE is_paid AND amount IS NOT NULL) f ON f.invoice_month = s.month_start
GROUP BY s.month_start
""")


def payment_failure_rate_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.month_start, count(f.invoice_id) AS invoices,
  count(CASE WHEN NOT f.is_paid THEN 1 END) AS unpaid,
  count(CASE WHEN f.invoice_id IS NOT NULL AND f.is_paid IS NULL THEN 1 END) AS unknown_status,
  {ratio_sql('count(CASE WHEN NOT f.is_paid THEN 1 END)', 'count(f.invoice_id)')} AS failure_rate
FROM {_month_spine_sql(period)} s
LEFT JOIN (SELECT * FROM fact_invoice WHERE amount > 0) f ON f.invoice_month = s.month_start
GROUP BY s.month_start
""")


def arppu_monthly_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.month_start, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(18,2)) AS revenue,
  count(DISTINCT CASE WHEN f.is_paid AND f.amount > 0 THEN f.user_id END) AS paying_users,
  {ratio_sql('coalesce(sum(f.revenue), 0)', 'count(DISTINCT CASE WHEN f.is_paid AND f.amount > 0 THEN f.user_id END)')} AS arppu
FROM {_month_spine_sql(period)} s LEFT JOIN fact_invoice f ON f.invoice_month = s.month_start
GROUP BY s.month_start
""")


def mrr_by_channel(invoice_fact: DataFrame, user_dim: DataFrame, period: Period) -> DataFrame:
    """Monthly recurring revenue per first-touch acquisition channel.

    Terms are summed per (user, month) first, so the join to the user
    dimension meets one row per user and month.  Every channel of the user
    dimension gets every month of the period (0.00 when none); invoices
    without a known user are in no row, so channels sum to at most the
    month's MRR.
    """
    per_user = (
        mrr_terms(invoice_fact, period)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "month_start")
        .agg(F.sum("term").alias("mrr"))
    )
    totals = (
        per_user.join(user_dim.select("user_id", "channel"), "user_id")
        .groupBy("channel", "month_start")
        .agg(F.sum("mrr").alias("mrr"))
    )
    grid = user_dim.select("channel").distinct().select(
        "channel",
        F.explode(
            F.sequence(F.lit(period.first_month), F.lit(period.last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    )
    return grid.join(totals, ["channel", "month_start"], "left").select(
        "month_start", "channel", F.coalesce("mrr", _zero()).cast(MONEY).alias("mrr")
    )
