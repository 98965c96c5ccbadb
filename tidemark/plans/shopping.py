"""How customers behave over time: visits, returns, products bought together, activity and the next purchase."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import US_DATETIME, line_amount, parse_date, parse_timestamp_ntz
from tidemark.functions.udf import merge_aggregate
from tidemark.operators.forest import grow_forest
from tidemark.plans.retail import retail_lines
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table


def _cancelled() -> Column:
    return F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    """Lines of known customers with a readable date that are no cancellations."""
    lines = retail_lines(spark, base).where(F.col("customer_id").isNotNull() & ~_cancelled())
    return lines.withColumn("day", parse_date("invoice_date", US_DATETIME)).where("day is not null")


def user_visits(spark: SparkSession, base: str) -> DataFrame:
    """Events of each user in visits that end after 30 quiet minutes, with the purchases made.

    Events within the same half hour of the clock always share a visit. They are summed up first, so a user with very many
    events brings at most 48 rows a day to the task that orders them.
    """
    events = read_table(spark, base, "events").distinct().where("user_id is not null and ts is not null")
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast(ts as timestamp_ntz))")
    bought = F.col("event_type") == "purchase"
    slots = events.groupBy("user_id", F.floor(micros / 1_800_000_000).alias("slot")).agg(
        F.min("ts").cast("timestamp_ntz").alias("first"), F.max("ts").cast("timestamp_ntz").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("value"))).alias("value"))
    order = Window.partitionBy("user_id").orderBy("slot")
    quiet = F.col("first") > F.lag("last").over(order) + F.expr("interval 30 minutes")
    visits = slots.withColumn("new", F.coalesce(quiet, F.lit(True)).cast("long")).withColumn("visit", F.sum("new").over(order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("purchase_value")).drop("visit")


USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS new FROM e),
v AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_value
FROM v GROUP BY user_id, visit
"""


def returns_matched(spark: SparkSession, base: str) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product, and the days in between.

    Purchases and returns of a customer and product are put in one order of time, so no purchase is paired with more than
    the returns that follow it.
    """
    lines = (retail_lines(spark, base).withColumn("at", parse_timestamp_ntz("invoice_date", US_DATETIME))
             .where("customer_id is not null and at is not null"))
    key = ["customer_id", "stock_code"]
    bought = lines.where(~_cancelled() & (F.col("quantity") > 0) & F.col("stock_code").isNotNull()).groupBy(*key, "at").agg(
        F.min("invoice_no").alias("purchase_invoice")).withColumn("purchased_at", F.col("at"))
    returned = lines.where(_cancelled()).select(*key, "at", "invoice_no", "quantity", F.lit(True).alias("returned"))
    upto = Window.partitionBy(*key).orderBy("at", F.col("returned").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("returned").isNull(), F.struct("purchase_invoice", "purchased_at")), ignorenulls=True).over(upto)
    both = bought.unionByName(returned, allowMissingColumns=True).withColumn("latest", latest).where("returned")
    return both.select("invoice_no", "stock_code", "customer_id", "quantity", "latest.purchase_invoice",
                       F.datediff(F.col("at").cast("date"), F.col("latest.purchased_at").cast("date")).alias("days_kept"))


RETURNS_MATCHED_SQL = """
WITH l AS (SELECT *, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS t, coalesce(starts_with(invoice_no, 'C'), false) AS back
           FROM retail_lines),
k AS (SELECT * FROM l WHERE customer_id IS NOT NULL AND t IS NOT NULL),
p AS (SELECT customer_id, stock_code, t, min(invoice_no) AS purchase_invoice FROM k WHERE NOT back AND quantity > 0 GROUP BY ALL)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, p.purchase_invoice,
  CAST(date_diff('day', CAST(p.t AS DATE), CAST(r.t AS DATE)) AS INT) AS days_kept
FROM (SELECT * FROM k WHERE back) r
ASOF LEFT JOIN p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code AND r.t >= p.t
"""


def products_bought_together(spark: SparkSession, base: str, percent: int = 1) -> DataFrame:
    """Pairs of products that share at least ``percent`` % of all baskets, with support, confidence and lift.

    A pair is never more frequent than its products. Products below the limit are left out before any pairs are formed, and
    the rest are at most 100 / ``percent`` times as many as a mean basket holds, however large the shop is.
    """
    lines = retail_lines(spark, base).where(F.col("invoice_no").isNotNull() & ~_cancelled())
    held = cut_lineage(lines.select("invoice_no", "stock_code").distinct())
    total = held.select("invoice_no").distinct().count()
    often = F.col("baskets") * 100 >= total * percent
    single = cut_lineage(held.where("stock_code is not null").groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(often))
    baskets = held.join(single.select("stock_code"), "stock_code").groupBy("invoice_no").agg(
        F.sort_array(F.collect_list("stock_code")).alias("all"))
    pairs = (baskets.select("all", F.posexplode("all").alias("i", "product_a"))
             .select("product_a", F.explode(F.expr("slice(all, i + 2, size(all))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).where(often))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("stock_code").alias(f"product_{side}"), F.col("baskets").alias(side)), f"product_{side}")
    n = F.col("baskets")
    return pairs.select("product_a", "product_b", "baskets", (n / F.lit(total)).alias("support"), (n / F.col("a")).alias("confidence_ab"),
                        (n / F.col("b")).alias("confidence_ba"), (n / F.col("a") / (F.col("b") / F.lit(total))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE NOT starts_with(invoice_no, 'C')),
t AS (SELECT count(DISTINCT invoice_no) AS total FROM h),
s AS (SELECT stock_code, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS baskets
      FROM h a JOIN h b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / total AS support, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
  baskets / a.n / (b.n / total) AS lift
FROM p JOIN s a ON a.stock_code = product_a JOIN s b ON b.stock_code = product_b, t WHERE baskets * 100 >= total
"""


def daily_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Different customers with a purchase in the 1, 7 and 30 days up to each calendar day.

    A purchase makes its customer active until the period has passed or the next purchase takes over. Only the customers who
    become active or inactive are counted per day, so no purchase is repeated for every day on which it counts.
    """
    periods = (1, 7, 30)
    days = _purchases(spark, base).select("customer_id", "day").distinct()
    later = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(f"c{p}") for p in periods])]
    changes += [F.struct(F.least(F.date_add("day", p), "later").alias("day"), *[F.lit(-int(p == q)).alias(f"c{q}") for q in periods])
                for p in periods]
    changed = cut_lineage(days.withColumn("later", later).select(F.explode(F.array(*changes)).alias("c")).select("c.*")
                          .groupBy("day").agg(*[F.sum(f"c{p}").alias(f"c{p}") for p in periods], F.max("c1").alias("starts")))
    calendar = changed.agg(F.explode(F.sequence(F.min("day"), F.max(F.when(F.col("starts") > 0, F.col("day"))))).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return calendar.join(changed, "day", "left").select("day", *[
        F.coalesce(F.sum(f"c{p}").over(upto), F.lit(0)).alias(f"active_{p}") for p in periods])


DAILY_ACTIVE_CUSTOMERS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS d FROM retail_lines
           WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false)),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT day, count(DISTINCT customer_id) FILTER (WHERE d = day) AS active_1,
  count(DISTINCT customer_id) FILTER (WHERE d > day - 7) AS active_7, count(DISTINCT customer_id) AS active_30
FROM c LEFT JOIN p ON d <= day AND d > day - 30 GROUP BY day
"""

HABITS = ["days_since", "days_known", "purchase_days", "recent_days", "spend", "recent_spend", "pace"]


def _habits(days: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """What is known of each customer on the cutoff day, and whether they buy within ``horizon`` days after it."""
    known, recent = F.col("day") <= F.lit(cutoff), F.col("day").between(cutoff - timedelta(horizon - 1), cutoff)
    follows = (F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(cutoff + timedelta(horizon)))
    found = days.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.max(F.when(known, F.col("day")))).alias("days_since"),
        F.datediff(F.lit(cutoff), F.min(F.when(known, F.col("day")))).alias("days_known"),
        F.count_if(known).alias("purchase_days"), F.count_if(recent).alias("recent_days"),
        F.sum(F.when(known, F.col("amount"))).alias("spend"), F.sum(F.when(recent, F.col("amount"))).alias("recent_spend"),
        F.max(follows.cast("int")).alias("bought"))
    return found.where("purchase_days > 0").withColumn("pace", F.col("purchase_days") / (F.col("days_known") + 1))


def repeat_purchase_forecast(spark: SparkSession, base: str, horizon: int = 90, trees: int = 50) -> DataFrame:
    """How likely each customer buys again within ``horizon`` days, learned from an earlier period than it is tested on.

    The latest ``horizon`` days are the test. The model learns from the ``horizon`` days before them, and never sees a
    purchase of the test period.
    """
    days = cut_lineage(_purchases(spark, base).groupBy("customer_id", "day").agg(F.sum(line_amount()).alias("amount")))
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return days.select("customer_id", F.lit(0).alias("bought"), F.lit(0.0).alias("probability"))
    past, test = (_habits(days, last - timedelta(n * horizon), horizon) for n in (2, 1))
    forest = grow_forest(past, HABITS, "bought", "customer_id", trees, depth=6, candidates=3, min_leaf=20)
    return test.select("customer_id", "bought", forest.predict(F.array(*[F.col(h).cast("double") for h in HABITS])).alias("probability"))


#: Amounts are told apart to this ratio when spending is compared.
STEP = 1.005


def _by_size(amounts: np.ndarray) -> np.ndarray:
    """Number and sum of the amounts of each size, smallest first: rows of (size, number, sum)."""
    return _add_sizes(np.column_stack([np.floor(np.log(amounts) / np.log(STEP)), np.ones(len(amounts)), amounts]))


def _add_sizes(rows: np.ndarray) -> np.ndarray:
    sizes, at = np.unique(rows[:, 0], return_inverse=True)
    return np.column_stack([sizes, np.bincount(at, rows[:, 1]), np.bincount(at, rows[:, 2])])


def _concentration(sizes: np.ndarray) -> list[float]:
    """Number of amounts, their Gini coefficient, and the share of the sum that the largest tenth holds."""
    people, money = (np.append(0, np.cumsum(sizes[:, i])) / sizes[:, i].sum() for i in (1, 2))
    return [float(sizes[:, 1].sum()), float(1 - ((money[1:] + money[:-1]) * np.diff(people)).sum()),
            float(1 - np.interp(0.9, people, money))]


def country_spend_concentration(spark: SparkSession, base: str) -> DataFrame:
    """How unevenly spending is spread over the customers of each country.

    Counts customers who spent more than they returned. ``gini`` is 0 if all spend alike and near 1 if one customer spends
    nearly everything; ``top_tenth_share`` is what the biggest tenth of customers spends. Both are accurate to 0.005, as
    amounts within half a percent of each other count as equal. A country needs no task that holds all its customers.
    """
    totals = (retail_lines(spark, base).where("customer_id is not null").groupBy("country", "customer_id")
              .agg(F.sum(line_amount()).cast("double").alias("spend")).where("spend > 0"))
    found = merge_aggregate(totals, ["country"], "spend", _by_size, lambda a, b: _add_sizes(np.concatenate([a, b])),
                            _concentration, "array<double>", "found")
    return found.select("country", F.col("found")[0].cast("long").alias("customers"), F.col("found")[1].alias("gini"),
                        F.col("found")[2].alias("top_tenth_share"))
