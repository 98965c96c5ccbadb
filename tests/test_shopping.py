"""Forecasts of the next purchase and of an e-mail's effect, on made-up customers with a planted pattern."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.plans import campaign, shopping


def test_purchases_after_the_cutoff_change_no_probability(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/retail_lines.parquet")
    before = shopping.repeat_purchase_forecast(spark, small).toPandas().set_index("customer_id")
    day = F.to_date("invoice_date", "M/d/yyyy H:mm")
    last = lines.where("customer_id is not null and not invoice_no like 'C%'").agg(F.max(day)).first()[0]
    # The customers of the test period are swapped for made-up ones, but for the last day.
    late = (day > F.date_sub(F.lit(last), 90)) & (day < F.lit(last))
    lines.withColumn("customer_id", F.when(late, F.col("customer_id") + 10 ** 9).otherwise(F.col("customer_id"))).write.parquet(
        str(tmp_path / "retail_lines.parquet"))
    after = shopping.repeat_purchase_forecast(spark, str(tmp_path)).toPandas().set_index("customer_id")
    assert before["probability"].to_dict() == after["probability"].to_dict()
    assert before["bought"].sum() > after["bought"].sum()


def test_uplift_finds_whom_a_mail_helps(spark, tmp_path):
    rng = np.random.default_rng(2)
    n = 8000
    visits, mailed, past = rng.integers(0, 20, n), rng.random(n) < 0.66, rng.uniform(0, 500, n)
    # Made up for the test: a mail adds 10 for frequent visitors and takes 5 from the others; past spending adds to both.
    spent = past / 20 + mailed * np.where(visits >= 10, 10, -5) + rng.normal(0, 5, n)
    rows = [(i, "email_a" if m else "ctrl", float(s), float(p), 30, int(v), None, 1.0, None, "east")
            for i, (m, s, p, v) in enumerate(zip(mailed, spent, past, visits))]
    spark.createDataFrame(rows, "customer_id long, arm string, purchase double, past_purchase double, days_since_last int, "
                                "visits int, age int, income double, gender string, region string").write.parquet(
        str(tmp_path / "campaign_targets.parquet"))
    found = campaign.campaign_uplift_scores(spark, str(tmp_path)).toPandas().set_index("customer_id")["uplift"].sort_index()
    assert abs(found[visits >= 12].mean() - 10) < 3 and abs(found[visits < 8].mean() + 5) < 3
