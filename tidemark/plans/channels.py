"""Book-shop channel jobs over ``shop_purchases`` and ``subscribers``: marts, rollups and weekly series.

Purchases from stores and the web are summarised per user and channel (every exported
row counts, exact repeats included: ``UNION ALL`` semantics, never ``UNION``), flagged
with newsletter membership through a left semi-join style lookup, and stored as long or
wide mart tables. Dates arrive as text in two paddings; single-letter patterns read both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import tails
from tidemark.functions.parsing import US_DATE, parse_date
from tidemark.functions.text import strip
from tidemark.operators import linear
from tidemark.plans.common import small_table
from tidemark.sources.tables import read_table

HISTOGRAM_BINS = 20
GRANGER_MAX_LAG = 5


def purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_purchases")


def subscribers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscribers")


def _newsletter(users: DataFrame, subs: DataFrame) -> DataFrame:
    """Add ``newsletter`` (1 when the user is subscribed) with a left join on distinct subscriber ids."""
    ids = subs.select("user_id").distinct().withColumn("__sub", F.lit(1))
    return users.join(ids, "user_id", "left").withColumn("newsletter", F.coalesce("__sub", F.lit(0)).cast("int")) \
        .drop("__sub")


def _amount() -> Column:
    return F.col("purchase_amount").cast("decimal(18,2)")


def channel_long(spark: SparkSession, base: str) -> DataFrame:
    p = purchases(spark, base)
    location = F.when(F.col("channel") == "web", "Online").when(F.col("channel") == "store", "Store")
    per = p.groupBy("user_id", location.alias("location")).agg(
        F.round(F.sum(_amount()), 2).cast("decimal(18,2)").alias("purchases"), F.count(F.lit(1)).alias("visits"))
    return _newsletter(per, subscribers(spark, base)).select("user_id", "location", "purchases", "visits",
                                                             "newsletter")


def channel_wide(spark: SparkSession, base: str) -> DataFrame:
    p = purchases(spark, base)
    web, store = F.col("channel") == "web", F.col("channel") == "store"
    zero = F.lit(0).cast("decimal(18,2)")
    per = p.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(web, _amount())), zero).cast("decimal(18,2)").alias("purchases_online"),
        F.count(F.when(web, 1)).alias("visits_online"),
        F.coalesce(F.sum(F.when(store, _amount())), zero).cast("decimal(18,2)").alias("purchases_store"),
        F.count(F.when(store, 1)).alias("visits_store"))
    return _newsletter(per, subscribers(spark, base)).select(
        "user_id", "purchases_online", "visits_online", "purchases_store", "visits_store", "newsletter")


def channel_mart_long(spark: SparkSession, base: str, table: str = "salesdw_long") -> DataFrame:
    """Spend and visits per user and location (Online, Store) with a newsletter flag, stored as a table."""
    channel_long(spark, base).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def channel_mart_wide(spark: SparkSession, base: str, table: str = "salesdw_wide") -> DataFrame:
    """One row per buyer with online and store spend and visits side by side, stored as a table."""
    channel_wide(spark, base).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def newsletter_channel_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Channel totals, visits and spend per visit for subscribers, non-subscribers and everyone."""
    wide = channel_wide(spark, base)
    out = wide.rollup("newsletter").agg(
        F.sum("purchases_online").cast("decimal(18,2)").alias("online_total"),
        F.sum("visits_online").alias("online_visits"),
        F.sum("purchases_store").cast("decimal(18,2)").alias("store_total"),
        F.sum("visits_store").alias("store_visits"))

    def avg(total, visits):
        return F.when(F.col(visits) != 0, F.col(total).cast("double") / F.col(visits))

    return out.select("newsletter", "online_total", "online_visits", avg("online_total", "online_visits").alias(
        "online_avg"), "store_total", "store_visits", avg("store_total", "store_visits").alias("store_avg"))


def clean_email(c: str = "email") -> Column:
    return F.lower(strip(F.col(c)))


def subscriber_status(spark: SparkSession, base: str) -> DataFrame:
    """Clean subscriber list: parsed sign-up date, purchase count and first purchase date."""
    per = purchases(spark, base).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min(parse_date("purchase_date", US_DATE)).alias("first_purchase"))
    subs = subscribers(spark, base)
    out = subs.join(per, "user_id", "left")
    n = F.coalesce("purchases", F.lit(0)).cast("long")
    return out.select("user_id", clean_email().alias("email_clean"),
                      parse_date("date_subscribed", US_DATE).alias("subscribed_on"), n.alias("purchases"),
                      "first_purchase", (n > 0).cast("int").alias("bought"))


def subscriber_thank_you_prompts(spark: SparkSession, base: str) -> DataFrame:
    """A personalised thank-you prompt for every subscriber with an e-mail who bought."""
    wide = channel_wide(spark, base)
    subs = subscribers(spark, base).filter(F.col("email").isNotNull()).select("user_id", clean_email().alias("e"))
    j = subs.join(wide, "user_id")
    total = (F.col("purchases_online") + F.col("purchases_store")).cast("decimal(19,2)")
    visits = F.col("visits_online") + F.col("visits_store")
    prompt = F.format_string(
        "Write a short thank-you note to the reader at %s. They made %d purchases worth %s (%s online, %s in store)."
        " Mention the newsletter.", F.col("e"), visits, total.cast("string"),
        F.col("purchases_online").cast("string"), F.col("purchases_store").cast("string"))
    return j.select("user_id", prompt.alias("prompt"))


def purchase_amount_histogram(spark: SparkSession, base: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of purchase amounts from the minimum to the maximum, empty bins kept."""
    p = purchases(spark, base)
    lo_hi = p.agg(F.min("purchase_amount").alias("lo"), F.max("purchase_amount").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, low double, high double, count bigint")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("purchase_amount") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = p.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    low = F.lit(lo) + F.col("bin") * F.lit(width)
    high = F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
    return grid.join(counts, "bin", "left").select("bin", low.alias("low"), high.alias("high"),
                                                  F.coalesce("count", F.lit(0)).alias("count"))


def weekly_channel_spend(spark: SparkSession, base: str) -> DataFrame:
    """Web (x) and store (y) spend per Monday-start week over the full week range, zero-filled."""
    p = purchases(spark, base).withColumn("week", F.date_trunc("week", parse_date("purchase_date", US_DATE))
                                          .cast("date")).filter(F.col("week").isNotNull())
    weekly = p.groupBy("week").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == "web", F.col("purchase_amount"))), F.lit(0.0)).alias("x"),
        F.coalesce(F.sum(F.when(F.col("channel") == "store", F.col("purchase_amount"))), F.lit(0.0)).alias("y"))
    span = weekly.agg(F.min("week").alias("a"), F.max("week").alias("b"))
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return weeks.join(weekly, "week", "left").select(
        "week", F.coalesce("x", F.lit(0.0)).alias("x"), F.coalesce("y", F.lit(0.0)).alias("y"))


def weekly_channel_granger(spark: SparkSession, base: str, max_lag: int = GRANGER_MAX_LAG) -> DataFrame:
    """Granger F tests of whether past weekly web spend helps predict weekly store spend, lags 1..max_lag.

    The weekly series has one row per week, so its lags are taken with a window over
    a week index; the regressions then run on sufficient statistics.
    """
    series = weekly_channel_spend(spark, base)
    start = series.agg(F.min("week")).first()[0]
    idx = F.floor(F.datediff("week", F.lit(start)) / 7).cast("long")
    indexed = series.withColumn("t", idx)
    lagged = indexed
    for lag in range(1, max_lag + 1):
        prev = indexed.select((F.col("t") + lag).alias("t"), F.col("x").alias(f"x{lag}"), F.col("y").alias(f"y{lag}"))
        lagged = lagged.join(prev, "t", "left")
    lagged = lagged.cache()
    rows = []
    for lag in range(1, max_lag + 1):
        data = lagged.filter(F.col(f"y{lag}").isNotNull())
        ys = {f"y{i}": F.col(f"y{i}") for i in range(1, lag + 1)}
        xs = {f"x{i}": F.col(f"x{i}") for i in range(1, lag + 1)}
        restricted = linear.ols(data, "y", ys)
        full = linear.ols(data, "y", {**ys, **xs})
        n = full.n
        df_den = n - 2 * lag - 1
        f = ((restricted.ssr - full.ssr) / lag) / (full.ssr / df_den) if df_den > 0 and full.ssr > 0 else None
        rows.append(dict(lag=lag, n=n, f_value=f, df_num=lag, df_den=df_den,
                         p_value=tails.f_upper(f, lag, df_den) if f is not None else None))
    lagged.unpersist()
    return small_table(spark, rows, [("lag", T.IntegerType()), ("n", T.LongType()), ("f_value", T.DoubleType()),
                                     ("df_num", T.IntegerType()), ("df_den", T.LongType()),
                                     ("p_value", T.DoubleType())])


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

_PARSED = "try_strptime(purchase_date, '%m/%d/%Y')::DATE"

CHANNEL_MART_LONG_SQL = """
SELECT p.user_id, CASE channel WHEN 'web' THEN 'Online' WHEN 'store' THEN 'Store' END AS location,
       CAST(round(sum(CAST(purchase_amount AS DECIMAL(18,2))), 2) AS DECIMAL(18,2)) AS purchases,
       count(*) AS visits,
       CAST(p.user_id IN (SELECT user_id FROM subscribers) AS INT) AS newsletter
FROM shop_purchases p GROUP BY p.user_id, location
"""

CHANNEL_MART_WIDE_SQL = """
SELECT user_id,
  coalesce(sum(CAST(purchase_amount AS DECIMAL(18,2))) FILTER (WHERE channel = 'web'), 0)::DECIMAL(18,2)
    AS purchases_online,
  count(*) FILTER (WHERE channel = 'web') AS visits_online,
  coalesce(sum(CAST(purchase_amount AS DECIMAL(18,2))) FILTER (WHERE channel = 'store'), 0)::DECIMAL(18,2)
    AS purchases_store,
  count(*) FILTER (WHERE channel = 'store') AS visits_store,
  CAST(user_id IN (SELECT user_id FROM subscribers) AS INT) AS newsletter
FROM shop_purchases GROUP BY user_id
"""

NEWSLETTER_CHANNEL_ROLLUP_SQL = f"""
WITH w AS ({CHANNEL_MART_WIDE_SQL})
SELECT newsletter, sum(purchases_online)::DECIMAL(18,2) AS online_total, sum(visits_online)::BIGINT AS online_visits,
  CASE WHEN sum(visits_online) <> 0 THEN CAST(sum(purchases_online) AS DOUBLE) / sum(visits_online) END AS online_avg,
  sum(purchases_store)::DECIMAL(18,2) AS store_total, sum(visits_store)::BIGINT AS store_visits,
  CASE WHEN sum(visits_store) <> 0 THEN CAST(sum(purchases_store) AS DOUBLE) / sum(visits_store) END AS store_avg
FROM w GROUP BY ROLLUP (newsletter)
"""

SUBSCRIBER_STATUS_SQL = f"""
WITH p AS (SELECT user_id, count(*) AS n, min({_PARSED}) AS fp FROM shop_purchases GROUP BY user_id)
SELECT s.user_id, lower(trim(email)) AS email_clean, try_strptime(date_subscribed, '%m/%d/%Y')::DATE AS subscribed_on,
       coalesce(n, 0) AS purchases, fp AS first_purchase, CAST(coalesce(n, 0) > 0 AS INT) AS bought
FROM subscribers s LEFT JOIN p USING (user_id)
"""

PURCHASE_AMOUNT_HISTOGRAM_SQL = """
WITH m AS (SELECT min(purchase_amount) AS lo, max(purchase_amount) AS hi, (max(purchase_amount) - min(purchase_amount))
           / 20.0 AS w FROM shop_purchases),
b AS (SELECT CASE WHEN w > 0 THEN least(floor((purchase_amount - lo) / w), 19) ELSE 0 END::INT AS bin, count(*) AS c
      FROM shop_purchases, m GROUP BY ALL),
g AS (SELECT range::INT AS bin FROM range(20))
SELECT g.bin, lo + g.bin * w AS low, CASE WHEN g.bin = 19 THEN hi ELSE lo + (g.bin + 1) * w END AS high,
       coalesce(c, 0) AS count FROM g CROSS JOIN m LEFT JOIN b USING (bin)
"""
