"""Payment planning for a table of accounts: level monthly loan payments and savings deposits.

For an annual rate in percent, r = rate / 1200 per month over n = 12 * years months with
g = (1 + r)^n: a loan of P repays P r g / (g - 1) a month and a savings goal G needs
G r / (g - 1) a month; at a zero rate both are the amount over n. Every account is a
row-local expression; totals per kind and overall come from one rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def monthly_payment(kind: Column, amount: Column, rate: Column, years: Column) -> Column:
    r = rate.cast("double") / 1200.0
    n = years.cast("double") * 12.0
    g = F.pow(1.0 + r, n)
    level = F.when(r == 0, amount / n)
    return level.otherwise(F.when(kind == "loan", amount * r * g / (g - 1.0)).otherwise(amount * r / (g - 1.0)))


def payment_schedule(accounts: DataFrame) -> DataFrame:
    """Per account (account_id, kind loan/savings, amount, rate, years): payment, months, paid and interest.

    Adds rows with account_id NULL holding totals per kind (and kind NULL for everything).
    Interest is what is paid beyond the principal for a loan, and what the deposits earn
    (goal minus deposits) for savings.
    """
    pay = monthly_payment(F.col("kind"), F.col("amount"), F.col("rate"), F.col("years"))
    rows = accounts.select("account_id", "kind", F.col("amount").cast("double").alias("amount"),
                           F.col("rate").cast("double").alias("rate"), F.col("years").cast("int").alias("years"),
                           pay.alias("monthly_payment"), (F.col("years") * 12).cast("int").alias("months"))
    rows = rows.withColumn("total_paid", F.col("monthly_payment") * F.col("months")).withColumn(
        "interest", F.when(F.col("kind") == "loan", F.col("total_paid") - F.col("amount"))
        .otherwise(F.col("amount") - F.col("total_paid")))
    totals = rows.rollup("kind").agg(F.sum("amount").alias("amount"), F.sum("monthly_payment").alias("monthly_payment"),
                                     F.sum("total_paid").alias("total_paid"), F.sum("interest").alias("interest"))
    totals = totals.select(F.lit(None).cast("long").alias("account_id"), "kind", "amount",
                           F.lit(None).cast("double").alias("rate"), F.lit(None).cast("int").alias("years"),
                           "monthly_payment", F.lit(None).cast("int").alias("months"), "total_paid", "interest")
    return rows.select(F.col("account_id").cast("long"), "kind", "amount", "rate", "years", "monthly_payment",
                       "months", "total_paid", "interest").unionByName(totals)
