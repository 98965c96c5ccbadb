from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.plans import retail


def test_rfm_model_matches_duckdb(spark, medium):
    assert_same(retail.rfm_model(spark, medium), medium, retail.RFM_MODEL_SQL)


def test_rfm_segment_counts_add_up(spark, small):
    df = retail.rfm_segment_counts(spark, small)
    assert_same(df, small, retail.RFM_SEGMENT_COUNTS_SQL)
    grand = df.filter(F.col("avg_group").isNull()).first()["customers"]
    leaves = df.filter(F.col("volume_group").isNotNull()).agg(F.sum("customers")).first()[0]
    assert grand == leaves


def test_customer_and_product_marts(spark, medium):
    assert_same(retail.customer_activity(spark, medium), medium, retail.CUSTOMER_ACTIVITY_SQL)
    assert_same(retail.product_order_counts(spark, medium), medium, retail.PRODUCT_ORDER_COUNTS_SQL)
    assert_same(retail.interpurchase_days(spark, medium), medium, retail.INTERPURCHASE_DAYS_SQL)


def test_pricing(spark, medium):
    assert_same(retail.product_price_elasticity(spark, medium), medium, retail.PRODUCT_PRICE_ELASTICITY_SQL, 7)
    assert_same(retail.optimal_price(spark, medium), medium, retail.OPTIMAL_PRICE_SQL, 7)


def test_revenue_reports(spark, medium):
    assert_same(retail.country_quarter_revenue(spark, medium), medium, retail.COUNTRY_QUARTER_REVENUE_SQL)
    assert_same(retail.product_quarter_grid(spark, medium), medium, retail.PRODUCT_QUARTER_GRID_SQL)
    assert_same(retail.country_top_customer(spark, medium), medium, retail.COUNTRY_TOP_CUSTOMER_SQL)


def test_odd_rows(spark, odd):
    assert_same(retail.rfm_model(spark, odd), odd, retail.RFM_MODEL_SQL)
    assert_same(retail.customer_activity(spark, odd), odd, retail.CUSTOMER_ACTIVITY_SQL)
    assert_same(retail.country_top_customer(spark, odd), odd, retail.COUNTRY_TOP_CUSTOMER_SQL)
