"""Monthly city temperature jobs over ``temperatures``: country panels, gap filling, series features.

A series is one city at one coordinate pair, ordered by month. Every order-dependent step
(interpolation, fills, lags, forecast windows) is a window partitioned by the series key:
a series holds at most one row per month, so no window partition grows with the number of
cities, and the data spreads over as many tasks as there are series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import ISO_DATE, parse_date, signed_coordinate
from tidemark.functions import tails
from tidemark.operators.inference import distribution_scores, group_moments
from tidemark.operators.kernels import landmark_features, radial
from tidemark.operators.ordering import exact_quantiles, row_index
from tidemark.operators.splits import split_ordered
from tidemark.operators.svm import margins_from_other_folds
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SERIES = ["city", "country", "latitude", "longitude"]
GRID_YEAR = 2010


def temperatures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "temperatures")


def _present(c: str) -> Column:
    """The reading with NaN treated as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _series(spark: SparkSession, base: str) -> DataFrame:
    df = temperatures(spark, base)
    return df.withColumns({"dt": parse_date("dt", ISO_DATE), "average_temperature": _present("average_temperature"),
                           "average_temperature_uncertainty": _present("average_temperature_uncertainty")})


def _order() -> Window:
    return Window.partitionBy(*SERIES).orderBy("dt")


def country_year_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature (missing readings skipped), reading count and mean coordinates per country and year."""
    df = _series(spark, base)
    return df.groupBy("country", F.year("dt").alias("year")).agg(
        F.avg("average_temperature").alias("avg_temperature"),
        F.count("average_temperature").alias("readings"),
        F.avg(signed_coordinate("latitude")).alias("avg_latitude"),
        F.avg(signed_coordinate("longitude")).alias("avg_longitude"))


def temperature_geo_grid(spark: SparkSession, base: str, year: int = GRID_YEAR) -> DataFrame:
    """Mean temperature per 5 x 10 degree cell for one year (cells rounded half to even)."""
    df = _series(spark, base).filter((F.year("dt") == year) & F.col("average_temperature").isNotNull())
    lat = (F.bround(signed_coordinate("latitude") / 5.0) * 5.0).alias("lat_cell")
    lon = (F.bround(signed_coordinate("longitude") / 10.0) * 10.0).alias("lon_cell")
    return df.groupBy(lat, lon).agg(F.avg("average_temperature").alias("avg_temperature"),
                                    F.count(F.lit(1)).alias("readings"))


def temperature_interpolation(spark: SparkSession, base: str) -> DataFrame:
    """Fill gaps linearly by row position between the neighbouring readings of the same series.

    Gaps before the first reading stay null; gaps after the last take the last reading.
    """
    df = _series(spark, base).withColumn("__pos", F.row_number().over(_order()))
    have = F.col("average_temperature").isNotNull()
    before = _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = _order().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    df = df.withColumns({
        "__pv": F.last("average_temperature", ignorenulls=True).over(before),
        "__pp": F.last(F.when(have, F.col("__pos")), ignorenulls=True).over(before),
        "__nv": F.first("average_temperature", ignorenulls=True).over(after),
        "__np": F.first(F.when(have, F.col("__pos")), ignorenulls=True).over(after),
    })
    line = F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (F.col("__pos") - F.col("__pp")) / (
        F.col("__np") - F.col("__pp"))
    filled = (F.when(have, F.col("average_temperature"))
              .when(F.col("__pv").isNotNull() & F.col("__nv").isNotNull(), line)
              .otherwise(F.col("__pv")))
    return df.select(*SERIES, "dt", "average_temperature", filled.alias("filled_temperature"))


def temperature_forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Carry the last known temperature and uncertainty forward within each series, independently."""
    df = _series(spark, base)
    before = _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*SERIES, "dt",
                     F.last("average_temperature", ignorenulls=True).over(before).alias("filled_temperature"),
                     F.last("average_temperature_uncertainty", ignorenulls=True).over(before)
                     .alias("filled_uncertainty"))


def city_year_change(spark: SparkSession, base: str) -> DataFrame:
    """Annual mean per series with the change and percent change from the previous calendar year."""
    df = _series(spark, base)
    annual = df.groupBy(*SERIES, F.year("dt").alias("year")).agg(F.avg("average_temperature").alias("annual_mean"))
    prev = annual.select(*SERIES, (F.col("year") + 1).alias("year"), F.col("annual_mean").alias("prev_mean"))
    out = annual.join(prev, SERIES + ["year"], "left")
    change = F.col("annual_mean") - F.col("prev_mean")
    return out.select(*SERIES, "year", "annual_mean", "prev_mean", change.alias("change"),
                      F.when(F.col("prev_mean") != 0, change / F.col("prev_mean")).alias("pct_change"))


def country_warming_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares trend of annual mean temperature on year per country, with R²."""
    annual = country_year_temperature(spark, base).filter(F.col("avg_temperature").isNotNull())
    x, y = F.col("year").cast("double"), F.col("avg_temperature")
    s = annual.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy")).filter("years >= 2")
    slope = F.col("cxy") / F.col("vx")
    return s.select("country", "years", slope.alias("slope_per_year"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def _forecast_windows(df: DataFrame, length: int, rate: int, ahead: int) -> DataFrame:
    w = _order()
    inputs = F.array(*[F.lead("average_temperature", i * rate).over(w) for i in range(length)])
    target = F.lead("average_temperature", rate * (length + ahead - 1)).over(w)
    out = df.select(*SERIES, F.col("dt").alias("start_dt"), inputs.alias("inputs"), target.alias("target"),
                    F.lead("dt", rate * (length + ahead - 1)).over(w).alias("target_dt"))
    complete = F.forall("inputs", lambda v: v.isNotNull()) & F.col("target").isNotNull()
    return out.filter(complete)


def temperature_forecast_windows(spark: SparkSession, base: str, length: int = 12, rate: int = 1,
                                 ahead: int = 1) -> DataFrame:
    """Fixed-length input windows of each series with the reading ``ahead`` steps after the window."""
    return _forecast_windows(_series(spark, base), length, rate, ahead).drop("target_dt")


def temperature_forecast_model(spark: SparkSession, base: str, penalties: tuple[float, ...] = (0.0, 0.01, 0.1)) -> DataFrame:
    """Next month's temperature by a linear model of the last twelve, for the latest quarter of all months.

    The model learns from the first half of the months; the quarter after it only chooses the penalty.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    series = _series(spark, base)
    months = series.select(F.col("dt").alias("target_dt")).distinct()
    n = max(1, months.count())
    # Half a month less than whole numbers, so that rounding never moves a border.
    shares = {"train": (n // 2 - 0.5) / n, "validation": n // 4 / n, "test": 1.0}
    months = split_ordered(months, shares, ["target_dt"])
    windows = cut_lineage(_forecast_windows(series, 12, 1, 1).join(months, "target_dt").withColumn("features", array_to_vector("inputs")))
    rows = windows.select(*SERIES, "target_dt", "split", "features", "target", F.col("inputs")[11].alias("naive"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    columns = [*SERIES, "target_dt", "target", "naive"]
    if train.isEmpty():
        return test.select(*columns, F.col("naive").alias("predicted"))
    models = [LinearRegression(labelCol="target", predictionCol="predicted", regParam=p).fit(train) for p in penalties]
    missed = lambda model: model.transform(rows.where("split = 'validation'")).agg(F.avg(F.abs(F.col("predicted") - F.col("target")))).first()[0]
    return min(models, key=lambda m: missed(m) or 0.0).transform(test).select(*columns, "predicted")


def naive_forecast_error(spark: SparkSession, base: str, horizon: int = 1) -> DataFrame:
    """Per series, mean absolute error of forecasting the reading ``horizon`` rows ahead by the current one."""
    df = _series(spark, base)
    later = F.lead("average_temperature", horizon).over(_order())
    pairs = df.select(*SERIES, F.col("average_temperature").alias("a"), later.alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    return pairs.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("b") - F.col("a")))
                                      .alias("mae"))


def temperature_missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Per country: rows, missing readings and uncertainties (null or NaN), share missing, complete rows."""
    df = temperatures(spark, base)
    mt = F.col("average_temperature").isNull() | F.isnan("average_temperature")
    mu = F.col("average_temperature_uncertainty").isNull() | F.isnan("average_temperature_uncertainty")
    out = df.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(mt, 1)).alias("missing_temperature"),
                                    F.count(F.when(mu, 1)).alias("missing_uncertainty"),
                                    F.count(F.when(~mt & ~mu, 1)).alias("complete_rows"))
    return out.select("country", "rows", "missing_temperature", "missing_uncertainty",
                      (F.col("missing_temperature") / F.col("rows")).alias("missing_share"), "complete_rows")


def country_temperature_box(spark: SparkSession, base: str) -> DataFrame:
    """Five-number summary per country with 1.5 IQR whiskers and the outlier count.

    Quartiles come from a distributed exact sort (no country is collected into one task);
    whiskers and outliers are one more aggregate against the per-country fences.
    """
    vals = _series(spark, base).filter(F.col("average_temperature").isNotNull()).select(
        "country", F.col("average_temperature").alias("v"))
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], by=["country"], names=["q1", "median", "q3"])
    q = q.withColumns({"iqr": F.col("q3") - F.col("q1")}).withColumns(
        {"lo_f": F.col("q1") - 1.5 * F.col("iqr"), "hi_f": F.col("q3") + 1.5 * F.col("iqr")})
    fences = q.select("country", "lo_f", "hi_f")
    w = vals.join(fences, "country").groupBy("country").agg(
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("upper_whisker"),
        F.count(F.when((F.col("v") < F.col("lo_f")) | (F.col("v") > F.col("hi_f")), 1)).alias("outliers"))
    return q.join(w, "country").select("country", F.col("n").cast("long").alias("n"), "min", "q1", "median", "q3",
                                       "max", "lower_whisker", "upper_whisker", "outliers")


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

_SIGNED = """CASE right(upper(trim({c})), 1) WHEN 'S' THEN -1 WHEN 'W' THEN -1 ELSE 1 END
  * CAST(regexp_extract(upper(trim({c})), '^([0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE)"""

COUNTRY_YEAR_TEMPERATURE_SQL = f"""
SELECT country, CAST(substr(dt, 1, 4) AS INT) AS year,
       avg(CASE WHEN NOT isnan(average_temperature) THEN average_temperature END) AS avg_temperature,
       count(CASE WHEN NOT isnan(average_temperature) THEN average_temperature END) AS readings,
       avg({_SIGNED.format(c='latitude')}) AS avg_latitude, avg({_SIGNED.format(c='longitude')}) AS avg_longitude
FROM temperatures GROUP BY ALL
"""

TEMPERATURE_MISSING_REPORT_SQL = """
SELECT country, count(*) AS rows,
  count(*) FILTER (WHERE average_temperature IS NULL OR isnan(average_temperature)) AS missing_temperature,
  count(*) FILTER (WHERE average_temperature_uncertainty IS NULL OR isnan(average_temperature_uncertainty))
    AS missing_uncertainty,
  missing_temperature / rows AS missing_share,
  count(*) FILTER (WHERE NOT (average_temperature IS NULL OR isnan(average_temperature))
    AND NOT (average_temperature_uncertainty IS NULL OR isnan(average_temperature_uncertainty))) AS complete_rows
FROM temperatures GROUP BY country
"""

TEMPERATURE_FORWARD_FILL_SQL = """
SELECT city, country, latitude, longitude, CAST(dt AS DATE) AS dt,
  last_value(average_temperature IGNORE NULLS) OVER w AS filled_temperature,
  last_value(average_temperature_uncertainty IGNORE NULLS) OVER w AS filled_uncertainty
FROM temperatures
WINDOW w AS (PARTITION BY city, country, latitude, longitude ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NAIVE_FORECAST_ERROR_SQL = """
WITH p AS (SELECT city, country, latitude, longitude, average_temperature AS a,
  lead(average_temperature) OVER (PARTITION BY city, country, latitude, longitude ORDER BY dt) AS b FROM temperatures)
SELECT city, country, latitude, longitude, count(*) AS pairs, avg(abs(b - a)) AS mae FROM p
WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
"""

CITY_YEAR_CHANGE_SQL = """
WITH a AS (SELECT city, country, latitude, longitude, CAST(substr(dt, 1, 4) AS INT) AS year,
                  avg(average_temperature) AS annual_mean FROM temperatures GROUP BY ALL)
SELECT a.city, a.country, a.latitude, a.longitude, a.year, a.annual_mean, p.annual_mean AS prev_mean,
       a.annual_mean - p.annual_mean AS change,
       CASE WHEN p.annual_mean <> 0 THEN (a.annual_mean - p.annual_mean) / p.annual_mean END AS pct_change
FROM a LEFT JOIN a p ON a.city = p.city AND a.country = p.country AND a.latitude = p.latitude
  AND a.longitude = p.longitude AND a.year = p.year + 1
"""

COUNTRY_TEMPERATURE_BOX_SQL = """
WITH v AS (SELECT country, average_temperature AS v FROM temperatures WHERE average_temperature IS NOT NULL),
q AS (SELECT country, count(*) AS n, min(v) AS mn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3, max(v) AS mx FROM v GROUP BY country)
SELECT q.country, n, mn AS min, q1, med AS median, q3, mx AS max,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (country) GROUP BY q.country, n, mn, q1, med, q3, mx
"""

COUNTRY_WARMING_TREND_SQL = f"""
WITH a AS (SELECT country, year, avg_temperature AS y FROM ({COUNTRY_YEAR_TEMPERATURE_SQL})
           WHERE avg_temperature IS NOT NULL)
SELECT country, count(*) AS years, covar_pop(y, year) / var_pop(year) AS slope_per_year,
  avg(y) - covar_pop(y, year) / var_pop(year) * avg(year) AS intercept,
  CASE WHEN var_pop(y) > 0 THEN covar_pop(y, year) ^ 2 / (var_pop(year) * var_pop(y)) END AS r2
FROM a GROUP BY country HAVING count(*) >= 2
"""


def unusual_temperatures(spark: SparkSession, base: str, tail: float = 0.05) -> DataFrame:
    """Each reading's place in the normal distribution of its series' readings of that calendar month.

    Readings with less than ``tail`` of the distribution beyond them are cold or warm.
    """
    keys = [*SERIES, "month"]
    readings = _series(spark, base).where("average_temperature is not null").withColumn("month", F.month("dt"))
    scored = distribution_scores(readings, "average_temperature", by=keys)
    groups = group_moments(readings, "average_temperature", by=keys).select(
        *keys, F.col("mean").alias("group_mean"), F.when(F.col("sd") > 0, F.col("sd") * tails.norm_ppf(1 - tail)).alias("reach"))
    low, high, value = F.col("group_mean") - F.col("reach"), F.col("group_mean") + F.col("reach"), F.col("average_temperature")
    return scored.join(groups, keys).select(
        *SERIES, "dt", value, "group_mean", F.col("average_temperature_cdf").alias("share_below"), low.alias("low_limit"),
        high.alias("high_limit"), F.when(value < low, "cold").when(value > high, "warm").otherwise("usual").alias("verdict"))


def frost_month_classifier(spark: SparkSession, base: str, folds: int = 5, landmarks: int = 50, c: float = 10.0,
                           missed_frost: float = 1.5) -> DataFrame:
    """Whether each place freezes in each calendar month, judged by a classifier that has not seen the place.

    The classifier knows a place on the globe and a time of the year, both as points on round surfaces, so that neither
    the date line nor New Year parts neighbours. Places are dealt into ``folds``, each judged by what the others teach. To
    miss a frost month costs ``missed_frost`` times as much as a false alarm. A place with an unreadable position gets null.
    """
    place = ["latitude", "longitude"]
    means = (_series(spark, base).where("average_temperature is not null").groupBy(*place, F.month("dt").alias("month"))
             .agg(F.avg("average_temperature").alias("mean_temperature"))
             .withColumn("frost", (F.col("mean_temperature") < 0).cast("int")))
    lat, lon = F.radians(signed_coordinate("latitude")), F.radians(signed_coordinate("longitude"))
    season = F.col("month") * (math.pi / 6)
    where = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), 2 * F.sin(lat), F.cos(season), F.sin(season))
    means = cut_lineage(means.withColumn("at", F.when((lat + lon + season).isNotNull(), where)))
    places = means.select(*place, F.xxhash64(*place).alias("drawn")).distinct()
    dealt = row_index(cut_lineage(places), ["drawn", *place]).select(
        *[F.col(p).alias(f"own_{p}") for p in place], (F.col("position") % folds).cast("int").alias("fold"))
    same = [F.col(p).eqNullSafe(F.col(f"own_{p}")) for p in place]
    rows = landmark_features(means.join(dealt, same), "at", radial(1.0), landmarks)
    cost = F.when(F.col("frost") == 1, missed_frost).otherwise(1.0)
    judged = margins_from_other_folds(rows, "at_features", "frost", "fold", folds, c, cost)
    return judged.select(*place, "month", "mean_temperature", "frost", (F.col("margin") > 0).cast("int").alias("predicted"))
