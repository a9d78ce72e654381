"""Customer, product, feed and document reports against DuckDB statements of the same results."""

import os

import pytest

from quarry.plans import baskets, builds, crime, integrity
from quarry.plans import customers as c
from quarry.plans import products as p
from quarry.plans import documents, sensors
from quarry.plans import staff as s
from quarry.plans import stocks as st
from quarry.plans import visa as v
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (c.run_customer_order_names, c.CUSTOMER_ORDER_NAMES_SQL),
    (c.run_customer_order_counts, c.CUSTOMER_ORDER_COUNTS_SQL),
    (c.run_customers_per_city, c.CUSTOMERS_PER_CITY_SQL),
    (c.run_customer_extract, c.CUSTOMER_EXTRACT_SQL),
    (c.run_customer_full_names, c.CUSTOMER_FULL_NAMES_SQL),
    (c.run_customer_alias, c.CUSTOMER_ALIAS_SQL),
    (c.run_customer_billing, c.CUSTOMER_BILLING_SQL),
    (c.run_customer_order_full_join, c.CUSTOMER_ORDER_FULL_JOIN_SQL),
    (c.run_customer_zip_check, c.CUSTOMER_ZIP_CHECK_SQL),
    (c.run_customers_without_orders, c.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (c.run_customer_text_standardize, c.CUSTOMER_TEXT_STANDARDIZE_SQL),
    (p.run_top_products_per_category, p.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (p.run_top_distinct_prices_per_category, p.TOP_DISTINCT_PRICES_PER_CATEGORY_SQL),
    (p.run_product_price_rank, p.PRODUCT_PRICE_RANK_SQL),
    (p.run_top_categories_by_price, p.TOP_CATEGORIES_BY_PRICE_SQL),
    (p.run_top_priced_products, p.TOP_PRICED_PRODUCTS_SQL),
    (p.run_products_by_category_price, p.PRODUCTS_BY_CATEGORY_PRICE_SQL),
    (crime.run_crime_lines_parse, crime.CRIME_LINES_PARSE_SQL),
    (crime.run_top_crime_types, crime.TOP_CRIME_TYPES_SQL),
    (builds.run_normalize_timestamps, builds.NORMALIZE_TIMESTAMPS_SQL),
    (v.run_visa_per_year, v.VISA_PER_YEAR_SQL),
    (v.run_visa_by_status, v.VISA_BY_STATUS_SQL),
    (v.run_visa_top_employers, v.VISA_TOP_EMPLOYERS_SQL),
    (v.run_visa_employers_per_year, v.VISA_EMPLOYERS_PER_YEAR_SQL),
    (v.run_visa_clean_load, v.VISA_CLEAN_LOAD_SQL),
    (st.run_stocks_to_parquet, st.STOCKS_COPY_SQL),
    (st.run_stocks_sorted, st.STOCKS_COPY_SQL),
    (st.run_stocks_missing_symbols, st.STOCKS_MISSING_SYMBOLS_SQL),
    (st.run_stocks_with_names, st.STOCKS_WITH_NAMES_SQL),
    (st.run_stock_moving_average, st.STOCK_MOVING_AVERAGE_SQL),
    (st.run_stock_prices_long, st.STOCK_PRICES_LONG_SQL),
    (s.run_birthday_report, s.BIRTHDAY_REPORT_SQL),
    (sensors.run_sensor_averages, sensors.SENSOR_AVERAGES_SQL),
    (c.run_customer_cohort_retention, c.CUSTOMER_COHORT_RETENTION_SQL),
    (c.run_customer_purchase_summary, c.CUSTOMER_PURCHASE_SUMMARY_SQL),
    (p.run_category_revenue_trend, p.CATEGORY_REVENUE_TREND_SQL),
    (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (integrity.run_retail_integrity_report, integrity.RETAIL_INTEGRITY_REPORT_SQL),
    (v.run_visa_wages_by_occupation, v.VISA_WAGES_BY_OCCUPATION_SQL),
    (st.run_stock_monthly_bars, st.STOCK_MONTHLY_BARS_SQL),
    (documents.run_word_count, documents.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__[4:] for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, folder, run, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(run(spark, root).collect(), duck_rows(root, sql), tol=1e-6)
