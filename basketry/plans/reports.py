"""Reports over the input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables (``purchase_lines``, ``movie_reviews``, ``run_requests``) and returns
the report as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions import review_flag
from basketry.operators import (
    approx,
    behavior,
    customers,
    forecast,
    graph,
    model,
    purchases,
    quality,
    recommendations,
    reviews,
    runs,
    similarity,
    timeline,
)
from basketry.plans import warehouse
from basketry.sources.tables import movie_reviews, purchase_lines, read_table, run_requests
from basketry.sources.workspace import new_work_dir

# Stamp used by reports that need a fixed run time.
DEFAULT_RUN_TS = "2026-12-01T00:00:00+00:00"


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return purchases.line_amounts(purchase_lines(spark, root))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.customer_spend(purchase_lines(spark, root))


def spend_text_rounding(spark: SparkSession, root: str) -> DataFrame:
    return purchases.spend_text_rounding(purchase_lines(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return purchases.invoice_totals(purchase_lines(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return purchases.monthly_revenue(purchase_lines(spark, root))


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return purchases.country_revenue(purchase_lines(spark, root))


def revenue_rollup_country_month(spark: SparkSession, root: str) -> DataFrame:
    return purchases.revenue_rollup_country_month(purchase_lines(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return purchases.hourly_sales_profile(purchase_lines(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return purchases.basket_size_histogram(purchase_lines(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return purchases.product_return_rates(purchase_lines(spark, root))


def top_stock_codes_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return purchases.top_stock_codes_by_revenue(purchase_lines(spark, root))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_tokens(movie_reviews(spark, root))


def review_stats(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_stats(reviews.classify_reviews(movie_reviews(spark, root)))


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return reviews.token_frequencies(movie_reviews(spark, root))


def keyword_near_misses(spark: SparkSession, root: str) -> DataFrame:
    return reviews.keyword_near_misses(movie_reviews(spark, root))


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.duplicate_reviews(movie_reviews(spark, root))


def review_length_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_length_by_customer(movie_reviews(spark, root))


def customer_behavior_from_tables(spark: SparkSession, root: str,
                                  run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The behaviour table straight from the Parquet tables."""
    from basketry.functions import resolve_run_ts
    r = movie_reviews(spark, root)
    return behavior.customer_behavior(purchase_lines(spark, root),
                                      reviews.classify_reviews(r), resolve_run_ts(run_ts))


def reviewer_coverage(spark: SparkSession, root: str) -> DataFrame:
    return behavior.reviewer_coverage(purchase_lines(spark, root), movie_reviews(spark, root))


def purchasers_without_reviews(spark: SparkSession, root: str) -> DataFrame:
    return behavior.purchasers_without_reviews(purchase_lines(spark, root),
                                               movie_reviews(spark, root))


def reviewers_without_purchases(spark: SparkSession, root: str) -> DataFrame:
    return behavior.reviewers_without_purchases(purchase_lines(spark, root),
                                                movie_reviews(spark, root))


def validate_purchases(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_purchases(purchase_lines(spark, root))


def duplicate_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_purchase_lines(purchase_lines(spark, root))


def late_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_purchase_lines(purchase_lines(spark, root))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_anomalies(purchase_lines(spark, root))


def stock_code_description_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.stock_code_description_variants(purchase_lines(spark, root))


def customer_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_country_conflicts(purchase_lines(spark, root))


def parse_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_customer_ids(purchase_lines(spark, root), movie_reviews(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_rfm(purchase_lines(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(customers.customer_rfm(purchase_lines(spark, root)))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.monthly_cohort_retention(purchase_lines(spark, root))


def days_between_invoices(spark: SparkSession, root: str) -> DataFrame:
    return customers.days_between_invoices(purchase_lines(spark, root))


def new_vs_returning_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_customers_monthly(purchase_lines(spark, root))


def customer_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    p = purchase_lines(spark, root)
    return customers.customer_spend_rank(purchases.customer_spend(p), customers.main_country(p))


def cancellation_matching(spark: SparkSession, root: str) -> DataFrame:
    return customers.cancellation_matching(purchase_lines(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return customers.price_changes(purchase_lines(spark, root))


def median_invoice_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.median_invoice_value_by_country(purchase_lines(spark, root))


def daily_sales_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return customers.daily_sales_rolling_7d(purchase_lines(spark, root))


def positive_rate_by_spend_decile(spark: SparkSession, root: str) -> DataFrame:
    return behavior.positive_rate_by_spend_decile(customer_behavior_from_tables(spark, root))


def spend_review_correlation(spark: SparkSession, root: str) -> DataFrame:
    return behavior.spend_review_correlation(customer_behavior_from_tables(spark, root))


def behavior_by_country(spark: SparkSession, root: str) -> DataFrame:
    return behavior.behavior_by_country(customer_behavior_from_tables(spark, root),
                                        purchase_lines(spark, root))


def resolve_run_stamps(spark: SparkSession, root: str) -> DataFrame:
    return runs.resolve_run_stamps(run_requests(spark, root))


def latest_run_per_date(spark: SparkSession, root: str) -> DataFrame:
    return runs.latest_run_per_date(run_requests(spark, root))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(purchase_lines(spark, root))


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_line_amount_quantiles(purchase_lines(spark, root))


def approx_top_stock_codes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_stock_codes(purchase_lines(spark, root))


def stock_code_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.stock_code_components(purchase_lines(spark, root))


def stock_code_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.stock_code_pagerank(purchase_lines(spark, root))


def frequent_item_pairs(spark: SparkSession, root: str) -> DataFrame:
    return graph.frequent_item_pairs(purchase_lines(spark, root))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_reviews(movie_reviews(spark, root))


def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, save, reload and score; the model lands in a fresh folder
    under the session's shared checkpoint folder."""
    return model.review_rating_model(movie_reviews(spark, root),
                                     new_work_dir(spark, "rating-model"))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return model.customer_segments_kmeans(customers.customer_rfm(purchase_lines(spark, root)))


def validate_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate every line, writing accepted lines (declared schema) and
    rejected lines (with their failing columns) to two folders."""
    from basketry.sources.files import write_parquet
    p = purchase_lines(spark, root)
    accepted, rejected = quality.split_by_declared_schema(p)
    work = new_work_dir(spark, "declared-schema")
    write_parquet(accepted, f"{work}/accepted")
    write_parquet(rejected, f"{work}/quarantine")
    return quality.validate_purchases(p)


def dedup_purchase_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated purchase lines and read them back."""
    from basketry.sources.files import read_parquet, write_parquet
    target = new_work_dir(spark, "dedup")
    write_parquet(quality.dedup_purchase_lines(purchase_lines(spark, root)), target)
    return read_parquet(spark, target)


def invalid_customer_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows with a missing or unreadable customer id, then count
    them per source and raw id text from the quarantine."""
    from basketry.sources.files import read_parquet, write_parquet
    target = new_work_dir(spark, "quarantine")
    rows = quality.invalid_customer_rows(purchase_lines(spark, root), movie_reviews(spark, root))
    write_parquet(rows, target)
    return quality.invalid_customer_keys(read_parquet(spark, target))


def keyword_rule_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    return reviews.keyword_rule_vs_rating(movie_reviews(spark, root))


def stock_code_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return purchases.stock_code_monthly_share(purchase_lines(spark, root))


def review_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_trends_monthly(movie_reviews(spark, root), read_table(spark, root, "review_dates"))


def review_purchase_context(spark: SparkSession, root: str) -> DataFrame:
    return timeline.review_purchase_context(movie_reviews(spark, root), read_table(spark, root, "review_dates"),
                                            purchase_lines(spark, root))


def repeat_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    return timeline.repeat_purchase_model(purchase_lines(spark, root))


def behavior_by_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.behavior_by_run(customer_behavior_from_tables(spark, root), run_requests(spark, root))


def runs_to_backfill(spark: SparkSession, root: str) -> DataFrame:
    return runs.runs_to_backfill(run_requests(spark, root))


def customer_behavior_original(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The behaviour metric with text keys and floating-point money, written as a
    Parquet folder and read back."""
    from basketry.functions import resolve_run_ts
    from basketry.sources.files import read_parquet, write_parquet
    target = new_work_dir(spark, "original-behavior")
    write_parquet(behavior.customer_behavior_text_keys(
        purchase_lines(spark, root), reviews.classify_reviews(movie_reviews(spark, root)),
        resolve_run_ts(run_ts), money="double"), target)
    return read_parquet(spark, target)


def product_recommendations(spark: SparkSession, root: str, as_of: str = "2026-09-01 00:00:00") -> DataFrame:
    return recommendations.product_recommendations(purchase_lines(spark, root), as_of)


def sales_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse from the purchases and return its sales with their attributes."""
    folder = new_work_dir(spark, "warehouse")
    warehouse.load_warehouse(spark, purchase_lines(spark, root), folder)
    return warehouse.described_sales(spark, folder)


def behavior_history(spark: SparkSession, root: str) -> DataFrame:
    classified = movie_reviews(spark, root).withColumn("positive_review", review_flag("review_str"))
    return timeline.behavior_history(purchase_lines(spark, root), classified, read_table(spark, root, "review_dates"))


def unbacked_refunds(spark: SparkSession, root: str) -> DataFrame:
    return customers.unbacked_refunds(purchase_lines(spark, root))


def learn_keywords(spark: SparkSession, root: str) -> DataFrame:
    return model.learn_keywords(movie_reviews(spark, root))


def demand_forecast(spark: SparkSession, root: str, as_of: str = "2026-09-01 00:00:00") -> DataFrame:
    return forecast.demand_forecast(purchase_lines(spark, root), as_of)
