"""Online shop jobs over ``retail_lines``: RFM scoring, customer and product marts, pricing.

Every job takes the caller's session and the folder holding the raw tables. Money is
computed in decimal (``round(quantity * unit_price, 2)``, half up) so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import (US_DATETIME, is_cancellation, line_amount, money, parse_date,
                                        parse_timestamp_ntz)
from tidemark.functions.text import WHITESPACE_RUN
from tidemark.operators.frames import distinct_rows, mode
from tidemark.operators.ordering import quantile_bucket, running_totals
from tidemark.session import cut_lineage, fresh_dir
from tidemark.sources.tables import RETAIL_LINES_SCHEMA, read_table

RFM_AS_OF = "2018-01-01"


def retail_lines(spark: SparkSession, base: str) -> DataFrame:
    """The invoice lines with their declared schema enforced on read."""
    return read_table(spark, base, "retail_lines", RETAIL_LINES_SCHEMA)


# ---------------------------------------------------------------- RFM

def customer_measures(lines: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Per known customer: country, total spend, average invoice value, days since last invoice, invoices.

    Lines are rounded and totalled per invoice first, then summarised per customer.
    """
    known = lines.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "invoice_no", "country",
        parse_date("invoice_date", US_DATETIME).alias("invoice_day"),
        line_amount().alias("amount"))
    invoices = known.groupBy("customer_id", "invoice_no").agg(
        F.sum("amount").alias("invoice_total"), F.max("invoice_day").alias("invoice_day"),
        F.min("country").alias("country"))
    customers = invoices.groupBy("customer_id").agg(
        F.min("country").alias("country"),
        F.sum("invoice_total").alias("__sum"),
        F.count(F.lit(1)).alias("customer_volume"),
        F.datediff(F.lit(as_of).cast("date"), F.max("invoice_day")).alias("days_since_last"))
    customers = customers.select(
        "customer_id", "country", money("__sum").alias("customer_total"),
        (F.col("__sum").cast("double") / F.col("customer_volume")).alias("customer_average"),
        F.col("days_since_last").cast("int").alias("days_since_last"),
        F.col("customer_volume").cast("long").alias("customer_volume"))
    return customers


def rfm_scores(lines: DataFrame, as_of: str = RFM_AS_OF, tiles: int = 5) -> DataFrame:
    """Recency, frequency and average-invoice scores per known customer, 1 best.

    Customer measures are scored with three global NTILEs whose ties fall to the smaller
    customer id.
    """
    customers = customer_measures(lines, as_of)
    customers = cut_lineage(customers)
    total = customers.count()
    scored = customers
    for name, key, asc in [("avg_group", "customer_average", False), ("last_group", "days_since_last", True),
                           ("volume_group", "customer_volume", False)]:
        tile = quantile_bucket(customers.select("customer_id", key), tiles, [(key, asc), "customer_id"], name,
                               total=total).select("customer_id", name)
        scored = scored.join(tile, "customer_id")
    return scored.select("customer_id", "country", "customer_total", "customer_average", "days_since_last",
                         "customer_volume", "avg_group", "last_group", "volume_group")


def rfm_model(spark: SparkSession, base: str) -> DataFrame:
    """Score every known customer and store the scores as table ``rfm_model`` (replacing it)."""
    scores = rfm_scores(retail_lines(spark, base))
    scores.write.mode("overwrite").saveAsTable("rfm_model")
    return spark.table("rfm_model")


def rfm_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers per score triple, with subtotals per leading scores and a grand total."""
    scores = rfm_scores(retail_lines(spark, base))
    return scores.rollup("avg_group", "last_group", "volume_group").agg(F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------- customer and product marts

def customer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Units, invoices and distinct products per known customer (cancellations subtract units)."""
    lines = retail_lines(spark, base).filter(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("stock_code").alias("products"))


def product_order_counts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` products on the most sale invoices, ties to the smaller stock code."""
    lines = retail_lines(spark, base).filter(~is_cancellation())
    per_product = lines.groupBy("stock_code").agg(
        F.count_distinct("invoice_no").alias("orders"), F.sum("quantity").cast("long").alias("units"))
    top = per_product.orderBy(F.col("orders").desc(), F.col("stock_code").asc_nulls_first()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("stock_code").asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), "stock_code", "orders", "units")


def interpurchase_days(spark: SparkSession, base: str) -> DataFrame:
    """Mean gap in days between a customer's distinct purchase dates; NULL for one-day buyers."""
    lines = retail_lines(spark, base).filter(F.col("customer_id").isNotNull() & ~is_cancellation())
    days = lines.select("customer_id", parse_date("invoice_date", US_DATETIME).alias("d"))
    per = days.groupBy("customer_id").agg(
        F.count_distinct("d").alias("purchase_days"), F.min("d").alias("first"), F.max("d").alias("last"))
    return per.select(
        "customer_id", "purchase_days",
        F.try_divide(F.datediff("last", "first").cast("double"), F.col("purchase_days") - 1).alias("mean_gap_days"))


def _priced_lines(spark: SparkSession, base: str) -> DataFrame:
    return retail_lines(spark, base).filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def price_elasticities(lines: DataFrame) -> DataFrame:
    """Per product with two or more prices: log-log slope and R², and the level elasticity at the means."""
    q, p = F.col("quantity").cast("double"), F.col("unit_price")
    per = lines.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("unit_price").alias("__pmin"), F.max("unit_price").alias("__pmax"),
        F.regr_slope(F.ln(q), F.ln(p)).alias("log_elasticity"),
        F.regr_r2(F.ln(q), F.ln(p)).alias("log_r2"),
        F.regr_slope(q, p).alias("__level_slope"),
        F.avg(p).alias("mean_price"), F.avg(q).alias("__mean_qty"))
    per = per.filter(F.col("__pmin") < F.col("__pmax"))
    return per.withColumn("level_elasticity", F.col("__level_slope") * F.col("mean_price") / F.col("__mean_qty"))


def product_price_elasticity(spark: SparkSession, base: str) -> DataFrame:
    """Price elasticity of line quantity per product in log-log and level-level forms."""
    est = price_elasticities(_priced_lines(spark, base))
    return est.select("stock_code", "n", "log_elasticity", "log_r2", "level_elasticity")


def optimal_price(spark: SparkSession, base: str, cost_ratio: float = 0.5) -> DataFrame:
    """Profit-maximising price c·e/(1+e) under constant-elasticity demand, for elastic products."""
    est = price_elasticities(_priced_lines(spark, base))
    e = F.col("log_elasticity")
    cost = F.lit(cost_ratio) * F.col("mean_price")
    return est.select(
        "stock_code", e.alias("elasticity"), cost.alias("unit_cost"),
        F.when(e < -1, cost * e / (e + 1)).alias("optimal_price"))


def country_quarter_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by country and year, one zero-filled column per quarter, and the year total."""
    lines = retail_lines(spark, base)
    d = parse_date("invoice_date", US_DATETIME)
    dated = lines.select("country", F.year(d).alias("year"), F.quarter(d).alias("qtr"),
                         line_amount().alias("amount")).filter(F.col("year").isNotNull())
    zero = F.lit(0).cast("decimal(18,2)")
    quarters = [F.coalesce(money(F.sum(F.when(F.col("qtr") == i, F.col("amount")))), zero).alias(f"q{i}")
                for i in range(1, 5)]
    out = dated.groupBy("country", "year").agg(*quarters)
    return out.select("country", F.col("year").cast("int"), "q1", "q2", "q3", "q4",
                      money(F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).alias("total"))


# Largest number of calendar quarters a grid may span (a thousand years); the quarter list is
# collected to the driver, so its size is checked against this bound.
MAX_GRID_QUARTERS = 4000


def product_quarter_grid(spark: SparkSession, base: str) -> DataFrame:
    """Units and lines per product and calendar quarter over the full product-by-quarter grid.

    Lines are reduced to (product, quarter) first; each product then carries a small map of
    its quarters, and the grid is an explode over the (bounded) list of quarters with data.
    """
    lines = retail_lines(spark, base)
    q = F.trunc(parse_date("invoice_date", US_DATETIME), "quarter")
    cells = lines.groupBy("stock_code", q.alias("quarter_start")).agg(
        F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"))
    cells = cut_lineage(cells)
    quarters = [r[0] for r in cells.filter(F.col("quarter_start").isNotNull())
                .select("quarter_start").distinct().limit(MAX_GRID_QUARTERS + 1).collect()]
    if len(quarters) > MAX_GRID_QUARTERS:
        raise ValueError("the data spans more calendar quarters than a grid allows")
    per_product = cells.groupBy("stock_code").agg(F.map_from_entries(F.collect_list(F.struct(
        F.coalesce(F.col("quarter_start").cast("string"), F.lit("")), F.struct("units", "lines")))).alias("m"))
    grid = per_product.select("stock_code", "m", F.explode(F.array(*[F.lit(x) for x in sorted(quarters)]))
                              .alias("quarter_start"))
    hit = F.col("m")[F.col("quarter_start").cast("string")]
    return grid.select("stock_code", "quarter_start",
                       F.coalesce(hit["units"], F.lit(0).cast("long")).alias("units"),
                       F.coalesce(hit["lines"], F.lit(0).cast("long")).alias("lines"))


def country_top_customer(spark: SparkSession, base: str) -> DataFrame:
    """Per country, the known customer with the largest spend there (ties to the smaller id)."""
    lines = retail_lines(spark, base).filter(F.col("customer_id").isNotNull())
    spend = lines.groupBy("country", "customer_id").agg(money(F.sum(line_amount())).alias("spend"))
    best = spend.groupBy("country").agg(F.max(F.struct("spend", (-F.col("customer_id")).alias("neg"))).alias("b"))
    return best.select("country", (-F.col("b.neg")).alias("customer_id"), F.col("b.spend").alias("spend"))


# ---------------------------------------------------------------- ingest

def retail_lines_clean(spark: SparkSession, base: str, table: str = "retail_lines_clean",
                       quarantine: str = "retail_lines_quarantine") -> DataFrame:
    """Validate raw lines, quarantine bad ones with a reason and store distinct clean lines.

    Bad: the date does not parse as M/d/yyyy H:mm, a negative price or a zero quantity.
    The clean table is partitioned by invoice month; both tables are replaced on each run,
    so a rerun after a stop leaves the same rows.
    """
    raw = retail_lines(spark, base)
    ts = parse_timestamp_ntz("invoice_date", US_DATETIME)
    reason = (F.when(ts.isNull(), F.lit("unparseable_invoice_date"))
              .when(F.col("unit_price") < 0, F.lit("negative_unit_price"))
              .when(F.col("quantity") == 0, F.lit("zero_quantity")))
    checked = raw.withColumn("reason", reason)
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").saveAsTable(quarantine)
    good = distinct_rows(checked.filter(F.col("reason").isNull()).drop("reason"), raw.count()).withColumn("invoice_ts", ts)
    clean = good.select(
        "invoice_no", "stock_code",
        F.regexp_replace("description", r"^\s+|\s+$", "").alias("description"),
        "quantity", "unit_price", "customer_id", "country", "invoice_ts", "received_at",
        is_cancellation().alias("is_cancellation"), line_amount().alias("line_amount"),
        F.date_format("invoice_ts", "yyyy-MM").alias("invoice_month"))
    clean.write.mode("overwrite").partitionBy("invoice_month").saveAsTable(table)
    return spark.table(table).drop("invoice_month")


# ---------------------------------------------------------------- cohorts

def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Known customers by first-purchase month: how many buy again k months later, and the share.

    Sale lines (no cancellations) are reduced to distinct (customer, month) first; each
    customer's cohort is its earliest month, joined back on the customer key.
    """
    lines = retail_lines(spark, base).filter(F.col("customer_id").isNotNull() & ~is_cancellation())
    month = F.trunc(parse_date("invoice_date", US_DATETIME), "month")
    active = lines.select("customer_id", month.alias("month")).filter(F.col("month").isNotNull()).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(cohort, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


def customer_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each known customer's invoices in time order with the running total of spend.

    Lines are totalled per invoice first; the running sum uses range-bucketed running totals
    keyed by (customer, time, invoice), so the wholesale account that holds a tenth of all
    lines is spread over many tasks instead of one window partition.
    """
    lines = retail_lines(spark, base).filter(F.col("customer_id").isNotNull())
    inv = lines.groupBy("customer_id", "invoice_no").agg(
        F.min(parse_timestamp_ntz("invoice_date", US_DATETIME)).alias("invoice_at"),
        F.sum(line_amount()).cast("decimal(18,2)").alias("invoice_total"))
    inv = cut_lineage(inv)
    out = running_totals(inv, ["invoice_at", "invoice_no"], ["invoice_total"], partition_by=["customer_id"],
                         suffix="__cum")
    return out.select("customer_id", "invoice_no", "invoice_at", "invoice_total",
                      F.col("invoice_total__cum").cast("decimal(20,2)").alias("running_total"))


def monthly_revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per calendar month (cancellations subtract) with the change against the previous month.

    Lines reduce to one row per month first, so the ordered window runs over a few dozen rows.
    """
    lines = retail_lines(spark, base)
    month = F.trunc(parse_date("invoice_date", US_DATETIME), "month")
    per = lines.filter(month.isNotNull()).groupBy(month.alias("month")).agg(
        F.sum(line_amount()).cast("decimal(18,2)").alias("revenue"), F.count_distinct("invoice_no").alias("invoices"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    change = (F.col("revenue") - prev).cast("decimal(19,2)")
    return per.select("month", "revenue", "invoices", prev.alias("prev_revenue"), change.alias("change"),
                      F.when(prev != 0, (F.col("revenue") - prev).cast("double") / prev.cast("double"))
                      .alias("pct_change"))


# ---------------------------------------------------------------- CSV export

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


#: A field may hold line breaks, so one task reads a whole file; files are kept small for that.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; quoted fields where needed, inner quotes doubled, nulls empty and blanks kept."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def retail_csv_roundtrip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export the invoice lines to CSV and read them back with the declared schema."""
    target = path or fresh_dir(spark, "retail_csv")
    write_csv(retail_lines(spark, base), target)
    return read_csv(spark, target, RETAIL_LINES_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by tests

_DUCK_LINES = """
  SELECT *, CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE) AS d,
         round(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(20,6)), 2) AS amount
  FROM retail_lines"""

RFM_MODEL_SQL = f"""
WITH l AS ({_DUCK_LINES}),
inv AS (SELECT customer_id, invoice_no, sum(amount) AS t, max(d) AS d FROM l
        WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, CAST(sum(t) AS DECIMAL(18,2)) AS customer_total,
             CAST(sum(t) AS DOUBLE) / count(*) AS customer_average,
             CAST(date_diff('day', max(d), DATE '2018-01-01') AS INT) AS days_since_last,
             count(*) AS customer_volume FROM inv GROUP BY 1),
k AS (SELECT customer_id, min(country) AS country FROM l WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, k.country, customer_total, customer_average, days_since_last, customer_volume,
  CAST(ntile(5) OVER (ORDER BY customer_average DESC, c.customer_id) AS INT) AS avg_group,
  CAST(ntile(5) OVER (ORDER BY days_since_last ASC, c.customer_id) AS INT) AS last_group,
  CAST(ntile(5) OVER (ORDER BY customer_volume DESC, c.customer_id) AS INT) AS volume_group
FROM c JOIN k USING (customer_id)
"""

RFM_SEGMENT_COUNTS_SQL = f"""
WITH m AS ({RFM_MODEL_SQL})
SELECT avg_group, last_group, volume_group, count(*) AS customers FROM m
GROUP BY ROLLUP (avg_group, last_group, volume_group)
"""

CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT stock_code) AS products
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""

PRODUCT_ORDER_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, stock_code) AS INT) AS rank, stock_code, orders, units
FROM (SELECT stock_code, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units
      FROM retail_lines WHERE NOT starts_with(invoice_no, 'C') GROUP BY 1)
ORDER BY orders DESC, stock_code LIMIT 10
"""

INTERPURCHASE_DAYS_SQL = f"""
WITH l AS ({_DUCK_LINES})
SELECT customer_id, count(DISTINCT d) AS purchase_days,
       CASE WHEN count(DISTINCT d) > 1 THEN date_diff('day', min(d), max(d)) / (count(DISTINCT d) - 1) END
         AS mean_gap_days
FROM l WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') GROUP BY 1
"""

PRODUCT_PRICE_ELASTICITY_SQL = """
SELECT stock_code, count(*) AS n, regr_slope(ln(quantity), ln(unit_price)) AS log_elasticity,
       regr_r2(ln(quantity), ln(unit_price)) AS log_r2,
       regr_slope(quantity, unit_price) * avg(unit_price) / avg(quantity) AS level_elasticity
FROM retail_lines WHERE quantity > 0 AND unit_price > 0
GROUP BY 1 HAVING min(unit_price) < max(unit_price)
"""

OPTIMAL_PRICE_SQL = """
SELECT stock_code, e AS elasticity, c AS unit_cost, CASE WHEN e < -1 THEN c * e / (1 + e) END AS optimal_price
FROM (SELECT stock_code, regr_slope(ln(quantity), ln(unit_price)) AS e, 0.5 * avg(unit_price) AS c
      FROM retail_lines WHERE quantity > 0 AND unit_price > 0
      GROUP BY 1 HAVING min(unit_price) < max(unit_price))
"""

COUNTRY_QUARTER_REVENUE_SQL = f"""
WITH l AS ({_DUCK_LINES})
SELECT country, CAST(year(d) AS INT) AS year,
  CAST(coalesce(sum(amount) FILTER (WHERE quarter(d) = 1), 0) AS DECIMAL(18,2)) AS q1,
  CAST(coalesce(sum(amount) FILTER (WHERE quarter(d) = 2), 0) AS DECIMAL(18,2)) AS q2,
  CAST(coalesce(sum(amount) FILTER (WHERE quarter(d) = 3), 0) AS DECIMAL(18,2)) AS q3,
  CAST(coalesce(sum(amount) FILTER (WHERE quarter(d) = 4), 0) AS DECIMAL(18,2)) AS q4,
  CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM l WHERE d IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_QUARTER_GRID_SQL = f"""
WITH l AS (SELECT *, date_trunc('quarter', d) AS qs FROM ({_DUCK_LINES})),
g AS (SELECT s.stock_code, q.qs FROM (SELECT DISTINCT stock_code FROM l) s,
      (SELECT DISTINCT qs FROM l WHERE qs IS NOT NULL) q),
a AS (SELECT stock_code, qs, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines FROM l GROUP BY 1, 2)
SELECT g.stock_code, CAST(g.qs AS DATE) AS quarter_start, coalesce(a.units, 0) AS units, coalesce(a.lines, 0) AS lines
FROM g LEFT JOIN a ON g.stock_code IS NOT DISTINCT FROM a.stock_code AND g.qs = a.qs
"""

COUNTRY_TOP_CUSTOMER_SQL = f"""
WITH l AS ({_DUCK_LINES}),
s AS (SELECT country, customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS spend FROM l
      WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT country, customer_id, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY spend DESC, customer_id) AS r FROM s) WHERE r = 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS ({_DUCK_LINES}),
a AS (SELECT DISTINCT customer_id, date_trunc('month', d)::DATE AS month FROM l
      WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND d IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
n AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
             count(*) AS customers FROM a JOIN c USING (customer_id) GROUP BY ALL)
SELECT n.cohort_month, months_since, n.customers, s.customers AS cohort_size, n.customers / s.customers AS retention
FROM n JOIN (SELECT cohort_month, customers FROM n WHERE months_since = 0) s USING (cohort_month)
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
WITH l AS ({_DUCK_LINES}),
i AS (SELECT customer_id, invoice_no, min(try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS invoice_at,
             CAST(sum(amount) AS DECIMAL(18,2)) AS invoice_total FROM l WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, invoice_no, invoice_at, invoice_total,
  CAST(sum(invoice_total) OVER (PARTITION BY customer_id ORDER BY invoice_at NULLS FIRST, invoice_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM i
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH l AS ({_DUCK_LINES}),
m AS (SELECT date_trunc('month', d)::DATE AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
             count(DISTINCT invoice_no) AS invoices FROM l WHERE d IS NOT NULL GROUP BY 1)
SELECT month, revenue, invoices, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(19,2)) AS change,
       CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0 THEN CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
            / CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) END AS pct_change
FROM m
"""


def product_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One clean row per product: its usual description and price, and how many spellings and lines there are."""
    lines = read_table(spark, base, "retail_lines", RETAIL_LINES_SCHEMA).select("stock_code", "description", "unit_price")
    clean = F.upper(F.trim(F.regexp_replace("description", WHITESPACE_RUN, " ")))
    usual = mode(lines.select("stock_code", F.when(clean != "", clean).alias("description")), "description", ["stock_code"])
    price = mode(lines.where("unit_price > 0"), "unit_price", ["stock_code"])
    counts = lines.groupBy("stock_code").agg(F.countDistinct("description").alias("spellings"), F.count("*").alias("lines"))
    return counts.join(usual, "stock_code", "left").join(price, "stock_code", "left").select(
        "stock_code", "description", "unit_price", "spellings", "lines")


PRODUCT_CATALOG_SQL = """
WITH l AS (SELECT stock_code, description, unit_price,
                  nullif(upper(trim(regexp_replace(description, '\\s+', ' ', 'g'))), '') AS clean FROM retail_lines),
d AS (SELECT stock_code, clean, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, clean) AS r
      FROM l WHERE clean IS NOT NULL GROUP BY stock_code, clean),
p AS (SELECT stock_code, unit_price, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price) AS r
      FROM l WHERE unit_price > 0 GROUP BY stock_code, unit_price)
SELECT c.stock_code, d.clean AS description, p.unit_price, c.spellings, c.lines
FROM (SELECT stock_code, count(DISTINCT description) AS spellings, count(*) AS lines FROM l GROUP BY stock_code) c
LEFT JOIN d ON d.stock_code = c.stock_code AND d.r = 1
LEFT JOIN p ON p.stock_code = c.stock_code AND p.r = 1
"""
