"""Activity metrics: active users by day, week and month, rolling windows,
stickiness, feature adoption, streaks, heavy users, lateness and profiles.

Everything starts from distinct user-days (or the activity fact), where a
heavy account is at most one row per day, so per-user windows stay bounded by
the number of calendar days whatever the event volume.

Rolling distinct counts (users active in the trailing 7 or 30 days) are
exact without expanding each user-day by the window width: each user-day
``d`` contributes +1 on ``d`` and -1 on ``min(next active day, d + w)``; the
count on a day is the running sum of contributions up to that day.  Per-day
sums are tiny (one row per calendar day), so the running sum is a window over
the calendar only.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions import epoch_micros, ratio, utc_wallclock
from saaslens.operators.calendar import Period, day_spine, month_spine, week_spine, week_start
from saaslens.operators.partitions import deal_out
from saaslens.plans.marts import with_marts

MONEY = "decimal(18,2)"


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _between(user_days: DataFrame, first: date, last: date) -> DataFrame:
    """The days from first to last; a written table's months are filtered too, which skips files."""
    days = user_days.where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    if "activity_month" in user_days.columns:
        days = days.where(F.col("activity_month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
    return days


def daily_active_users(user_days: DataFrame, period: Period) -> DataFrame:
    """Distinct active users per day of the period (0 on days without activity)."""
    per_day = (
        _between(user_days, period.first_day, period.last_day)
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return day_spine(user_days.sparkSession, period).join(per_day, "activity_date", "left").select(
        "activity_date", _zero("active_users")
    )


def weekly_active_users(user_days: DataFrame, period: Period) -> DataFrame:
    """Distinct active users per Monday-starting week, counting days of the period only."""
    per_week = (
        _between(user_days, period.first_day, period.last_day)
        .select("user_id", week_start(F.col("activity_date")).alias("week_start"))
        .distinct()
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return week_spine(user_days.sparkSession, period).join(per_week, "week_start", "left").select(
        "week_start", _zero("active_users")
    )


def monthly_active_users(user_days: DataFrame, period: Period) -> DataFrame:
    """Distinct active users per calendar month of the period."""
    per_month = (
        _between(user_days, period.first_day, period.last_day)
        .select("user_id", F.trunc("activity_date", "month").alias("month_start"))
        .distinct()
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return month_spine(user_days.sparkSession, period).join(per_month, "month_start", "left").select(
        "month_start", _zero("active_users")
    )


ROLLING = {"dau": 1, "wau_7d": 7, "mau_30d": 30}


def _rolling_changes(user_days: DataFrame) -> DataFrame:
    """(day, a change per window length): their running sums are the trailing distinct counts."""
    next_day = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    change = lambda day, **by: F.struct(day.alias("day"), *[F.lit(by.get(name, 0)).alias(name) for name in ROLLING])
    came = change(F.col("activity_date"), **dict.fromkeys(ROLLING, 1))
    # least() skips the NULL after a user's last day
    left = [change(F.least("next_day", F.date_add("activity_date", width)), **{name: -1}) for name, width in ROLLING.items()]
    return user_days.select("activity_date", next_day.alias("next_day")).select(F.inline(F.array(came, *left)))


def rolling_active_users(user_days: DataFrame, period: Period, partitions: int | None = None) -> DataFrame:
    """Per day: distinct users active that day, in the trailing 7 and 30 days.

    Each user's days are put in order once for all three, in the given number
    of partitions or as many as Spark chooses.  A day that leaves a window
    before the period adds nothing to the counts in it.
    """
    in_reach = _between(user_days, period.first_day - timedelta(days=max(ROLLING.values()) - 1), period.last_day)
    if partitions:
        in_reach = deal_out(in_reach, ["user_id"], partitions)
    spine = day_spine(user_days.sparkSession, period, "day")
    changes = _rolling_changes(in_reach).where(F.col("day") <= period.last)
    per_day = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in ROLLING])
    days = spine.withColumns({name: F.lit(0).cast("bigint") for name in ROLLING}).unionByName(per_day)
    summed = days.groupBy("day").agg(*[F.sum(name).alias(name) for name in ROLLING])
    calendar = Window.orderBy("day")  # one row per calendar day
    running = summed.select("day", *[F.sum(name).over(calendar).alias(name) for name in ROLLING])
    return spine.join(running, "day", "left").select(F.col("day").alias("activity_date"), *[_zero(name) for name in ROLLING])


def stickiness(user_days: DataFrame, period: Period) -> DataFrame:
    """Average DAU over all days of each month divided by that month's MAU."""
    dau = daily_active_users(user_days, period)
    avg_dau = dau.groupBy(F.trunc("activity_date", "month").alias("month_start")).agg(
        F.avg("active_users").alias("avg_dau")
    )
    mau = monthly_active_users(user_days, period).withColumnRenamed("active_users", "mau")
    return (
        mau.join(avg_dau, "month_start", "left")
        .select("month_start", F.col("avg_dau").cast("double"), "mau")
        .withColumn("stickiness", ratio("avg_dau", "mau"))
    )


def weekly_feature_adoption(
    activity_fact: DataFrame, period: Period, features=("FEATURE_A", "FEATURE_B")
) -> DataFrame:
    """Per week: active users and the share who used each feature."""
    per_user_week = (
        activity_fact.where(period.contains(F.col("activity_date")))
        .groupBy("user_id", week_start(F.col("activity_date")).alias("week_start"))
        .agg(*[F.max(F.col("event_name") == f).alias(f"f{i}") for i, f in enumerate(features)])
    )
    per_week = per_user_week.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("wau"),
        *[F.count_if(F.col(f"f{i}")).alias(f"f{i}") for i in range(len(features))],
    )
    names = [f.lower() for f in features]
    out = week_spine(activity_fact.sparkSession, period).join(per_week, "week_start", "left").select(
        "week_start",
        _zero("wau"),
        *[F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias(f"{n}_users") for i, n in enumerate(names)],
    )
    for n in names:
        out = out.withColumn(f"{n}_share", ratio(f"{n}_users", "wau"))
    return out


def activity_streaks(user_days: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive active days (earliest run on ties)."""
    rn = F.row_number().over(Window.partitionBy("user_id").orderBy("activity_date"))
    runs = (
        user_days.withColumn("grp", F.date_sub("activity_date", rn))
        .groupBy("user_id", "grp")
        .agg(
            F.count(F.lit(1)).alias("len"),
            F.min("activity_date").alias("s"),
            F.max("activity_date").alias("e"),
        )
    )
    best = runs.groupBy("user_id").agg(
        F.sum("len").alias("active_days"),
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("s"), F.col("e"))).alias("b"),
    )
    return best.select(
        "user_id",
        F.col("active_days").cast("bigint"),
        (-F.col("b.neg")).cast("int").alias("longest_streak"),
        F.col("b.s").alias("streak_start"),
        F.col("b.e").alias("streak_end"),
    )


def top_users_by_events(app_events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most distinct events and their share of all events."""
    total = app_events.select(F.count_distinct("event_id").alias("t"))
    per_user = (
        app_events.where(F.col("user_id").isNotNull())
        .select("user_id", "event_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    top = per_user.orderBy(F.col("event_count").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("event_count").desc(), F.col("user_id").asc())  # over n rows
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "user_id",
        "event_count",
        ratio(F.col("event_count"), total.scalar()).alias("share"),
    )


def approx_monthly_active_users(stg_events: DataFrame, period: Period, lg_k: int = 16) -> DataFrame:
    """Monthly active users from mergeable HyperLogLog sketches.

    Sketches are built per day (cheap, partial per task) and unioned per
    month, so a dashboard can keep daily sketches and merge any range.  With
    ``lg_k = 16`` the relative standard error is about 0.4%.
    """
    active = stg_events.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    day = F.to_date("event_date")
    daily = (
        active.where(period.contains(day))
        .groupBy(day.alias("d"))
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    )
    monthly = daily.groupBy(F.trunc("d", "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_active_users")
    )
    return month_spine(stg_events.sparkSession, period).join(monthly, "month_start", "left").select(
        "month_start", _zero("approx_active_users")
    )


def late_arrival_profile(stg_events: DataFrame) -> DataFrame:
    """Per UTC event day: how many rows reached the collector late, and the worst delay."""
    t = F.col("event_date")
    delay = epoch_micros(utc_wallclock("received_at")) - epoch_micros(t)
    hour = 3600 * 1_000_000
    rows = stg_events.where(t.isNotNull()).select(F.to_date(t).alias("event_day"), delay.alias("delay"))
    return rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("delay") > hour).alias("delayed_1h"),
        F.count_if(F.col("delay") > 24 * hour).alias("delayed_1d"),
        F.count_if(F.col("delay") > 72 * hour).alias("delayed_3d"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
        F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def user_360(
    user_dim: DataFrame,
    stg_sessions: DataFrame,
    subscription_fact: DataFrame,
    invoice_fact: DataFrame,
    user_days: DataFrame,
) -> DataFrame:
    """One profile row per user: acquisition, sessions, subscriptions, revenue, activity.

    Each fact is first reduced to one row per user, then joined to the users.
    """
    sessions = stg_sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count")
    )
    subs = subscription_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("subscription_count"),
        F.max(
            F.struct(
                F.col("start_date").isNotNull().alias("has_start"),
                F.col("start_date"),
                F.col("subscription_id"),
                F.col("plan_id"),
            )
        ).alias("latest"),
    )
    money = invoice_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("revenue").alias("revenue"),
        F.max(F.col("is_paid") & (F.col("amount") > 0)).alias("is_payer"),
    )
    activity = user_days.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("activity_date").alias("last_active_date")
    )
    return (
        user_dim.join(sessions, "user_id", "left")
        .join(subs, "user_id", "left")
        .join(money, "user_id", "left")
        .join(activity, "user_id", "left")
        .select(
            "user_id",
            "channel",
            "region",
            "signup_date",
            _zero("session_count"),
            _zero("subscription_count"),
            F.col("latest.plan_id").alias("current_plan_id"),
            F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
            F.coalesce("is_payer", F.lit(False)).alias("is_payer"),
            _zero("active_days"),
            "last_active_date",
        )
    )


def at_risk_subscribers(
    subscription_fact: DataFrame, user_days: DataFrame, period: Period, quiet_days: int = 14
) -> DataFrame:
    """Subscriptions live at the period end whose users were inactive for the last two weeks."""
    end = period.last
    live = subscription_fact.where(
        F.col("user_id").isNotNull()
        & (F.col("start_date") <= end)
        & (F.col("churn_date").isNull() | (F.col("churn_date") > end))
    ).select("subscription_id", "user_id", "plan_id")
    last_seen = (
        user_days.where(F.col("activity_date") <= end)
        .groupBy("user_id")
        .agg(F.max("activity_date").alias("last_active_date"))
    )
    quiet_from = F.date_sub(end, quiet_days - 1)
    return (
        live.join(last_seen, "user_id", "left")
        .where(F.col("last_active_date").isNull() | (F.col("last_active_date") < quiet_from))
        .select("subscription_id", "user_id", "plan_id", "last_active_date")
    )


def _day_spine_sql(period: Period, name: str = "activity_date") -> str:
    return (
        f"(SELECT CAST(d AS DATE) AS {name} FROM range(DATE '{period.first_day}', "
        f"DATE '{period.last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))"
    )


def daily_active_users_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.activity_date, count(u.user_id) AS active_users
FROM {_day_spine_sql(period)} s LEFT JOIN user_days u USING (activity_date) GROUP BY s.activity_date
""")


def weekly_active_users_sql(period: Period) -> str:
    return with_marts(f"""
SELECT w.week_start, count(DISTINCT u.user_id) AS active_users
FROM (SELECT DISTINCT CAST(date_trunc('week', activity_date) AS DATE) AS week_start FROM {_day_spine_sql(period)}) w
LEFT JOIN (SELECT * FROM user_days WHERE activity_date BETWEEN DATE '{period.first_day}' AND DATE '{period.last_day}') u
  ON CAST(date_trunc('week', u.activity_date) AS DATE) = w.week_start
GROUP BY w.week_start
""")


def monthly_active_users_sql(period: Period) -> str:
    return with_marts(f"""
SELECT m.month_start, count(DISTINCT u.user_id) AS active_users
FROM (SELECT DISTINCT CAST(date_trunc('month', activity_date) AS DATE) AS month_start FROM {_day_spine_sql(period)}) m
LEFT JOIN (SELECT * FROM user_days WHERE activity_date BETWEEN DATE '{period.first_day}' AND DATE '{period.last_day}') u
  ON CAST(date_trunc('month', u.activity_date) AS DATE) = m.month_start
GROUP BY m.month_start
""")


def rolling_active_users_sql(period: Period) -> str:
    return with_marts(f"""
SELECT s.activity_date,
  count(DISTINCT CASE WHEN u.activity_date = s.activity_date THEN u.user_id END) AS dau,
  count(DISTINCT CASE WHEN u.activity_date > s.activity_date - 7 THEN u.user_id END) AS wau_7d,
  count(DISTINCT u.user_id) AS mau_30d
FROM {_day_spine_sql(period)} s
LEFT JOIN user_days u ON u.activity_date BETWEEN s.activity_date - 29 AND s.activity_date
GROUP BY s.activity_date
""")


def activity_streaks_sql() -> str:
    return with_marts("""
SELECT user_id, active_days, longest_streak, streak_start, streak_end FROM (
  SELECT user_id, sum(len) OVER (PARTITION BY user_id) AS active_days, CAST(len AS INTEGER) AS longest_streak,
         s AS streak_start, e AS streak_end,
         row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rn
  FROM (SELECT user_id, grp, count(*) AS len, min(activity_date) AS s, max(activity_date) AS e
        FROM (SELECT user_id, activity_date,
                     activity_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY activity_date) AS INTEGER) AS grp
              FROM user_days) GROUP BY user_id, grp))
WHERE rn = 1
""")


def late_arrival_profile_sql() -> str:
    return with_marts("""
SELECT CAST(event_date AS DATE) AS event_day, count(*) AS total_rows,
  count(CASE WHEN delay > 3600000000 THEN 1 END) AS delayed_1h,
  count(CASE WHEN delay > 86400000000 THEN 1 END) AS delayed_1d,
  count(CASE WHEN delay > 259200000000 THEN 1 END) AS delayed_3d,
  count(CASE WHEN delay < 0 THEN 1 END) AS early_rows,
  CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT event_date, epoch_us(received_at) - epoch_us(event_date) AS delay
      FROM stg_events WHERE event_date IS NOT NULL)
GROUP BY ALL
""")
