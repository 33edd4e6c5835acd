"""Tests for models against simple baselines on holdout data, and on edge-case or empty inputs."""

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, query, collect_tuples
from tests.made_up import make_fact_row, make_fact_df, make_star_schema
from tillstar.analytics.duckdb_sql import RFM_METRICS, ENRICHED_LINES
from tillstar.functions.duckdb_sql import total
from tillstar.models import delivery, forecast, losses, recommendations, segments
from tillstar.plans.duckdb_sql import MERGED_FACT, DEDUPLICATED_PRODUCTS
from tillstar.sources.inputs import read_star, read_table


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def latest_year_sql(columns, condition):
    return f"""SELECT {columns} FROM {ENRICHED_LINES} WHERE {condition}
               QUALIFY order_year = max(order_year) OVER ()"""


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_loss_classifier_beats_discount_baseline(spark, sample_dir):
    scored_df = losses.loss_line_classifier(spark, sample_dir)
    scored_pdf = to_pandas(scored_df)
    auc = roc_auc(scored_pdf.loss_probability, scored_pdf.is_loss)
    assert auc >= roc_auc(scored_pdf.discount_rate.fillna(0), scored_pdf.is_loss) + 0.02
    assert losses.area_under_roc(scored_df) == pytest.approx(auc, abs=0.005)


def test_loss_classifier_scores_every_line_of_the_latest_year(spark, odd_dir):
    scored_df = losses.loss_line_classifier(spark, odd_dir)
    columns = (
        "row_id, order_id, product_key, discount_rate, profit_amount < 0 AS is_loss"
    )
    expected_sql = latest_year_sql(columns, "profit_amount IS NOT NULL")
    assert_matches_sql(scored_df.drop("loss_probability"), expected_sql, odd_dir)
    assert to_pandas(scored_df).loss_probability.between(0, 1).all()


def test_delivery_model_beats_mean_baseline(spark, sample_dir):
    scored_df = delivery.delivery_days_model(spark, sample_dir)
    scored_pdf = to_pandas(scored_df)
    train_filter = f"days >= 0 AND order_year < {scored_pdf.order_date[0].year}"
    [(train_mean,)] = query(
        sample_dir, f"SELECT avg(days) FROM {ENRICHED_LINES} WHERE {train_filter}"
    )
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((prediction - scored_pdf.delivery_days) ** 2))
        for prediction in (scored_pdf.predicted_days, train_mean)
    )
    assert model_rmse <= 0.9 * baseline_rmse
    assert delivery.compute_rmse(scored_df) == pytest.approx(model_rmse)


def test_delivery_model_predicts_every_line_of_the_latest_year(spark, odd_dir):
    scored_df = delivery.delivery_days_model(spark, odd_dir)
    columns = (
        "row_id, order_id, region, shipping_mode, order_date, days AS delivery_days"
    )
    assert_matches_sql(
        scored_df.drop("predicted_days"), latest_year_sql(columns, "days >= 0"), odd_dir
    )
    assert to_pandas(scored_df).predicted_days.between(0, 100).all()


def test_holdout_labels_do_not_leak_into_models(spark, awkward_dir):
    fact_df, customers_df, products_df, _ = read_star(spark, awkward_dir)
    perturbed_df = fact_df.withColumns(
        {
            "profit_amount": F.expr(
                "if(year(order_date) = 2023, -profit_amount, profit_amount)"
            ),
            "ship_date": F.expr(
                "if(year(order_date) = 2023 AND ship_date >= order_date, ship_date + 9, ship_date)"
            ),
        }
    )
    fact_variants = (fact_df, perturbed_df)
    assert_same_rows(
        *(losses.score_losses(df, products_df).drop("is_loss") for df in fact_variants)
    )
    assert_same_rows(
        *(
            delivery.predict_delivery_days(df, customers_df).drop("delivery_days")
            for df in fact_variants
        )
    )


def test_models_score_first_year_without_history(spark):
    fact_df, customers_df, products_df, _ = make_star_schema(spark, [make_fact_row()])
    assert losses.score_losses(fact_df, products_df).first().loss_probability == 0
    assert (
        delivery.predict_delivery_days(fact_df, customers_df).first().predicted_days
        == 0
    )
    assert segments.value_clusters(fact_df).first().cluster == 0


def test_clusters_are_compact_and_converged(spark, sample_dir):
    customers_pdf = to_pandas(segments.customer_value_clusters(spark, sample_dir))
    log_features = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spend"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[customers_pdf.index, customers_pdf.cluster].sum()
        <= 0.45 * scaled_features.size
    )


def test_assigns_every_customer_to_a_cluster(spark, odd_dir):
    customers_df = segments.customer_value_clusters(spark, odd_dir)
    assert_matches_sql(customers_df.drop("cluster"), RFM_METRICS, odd_dir)
    assert to_pandas(customers_df).cluster.between(0, 3).all()


HELD_OUT_SALES = f"""
    WITH lines AS (
        SELECT *, date_diff('month', order_month, max(order_month) OVER ()) AS ago
        FROM {ENRICHED_LINES} WHERE order_date IS NOT NULL AND isfinite(sales_amount))
    SELECT product_category, product_sub_category,
        ((SELECT max(order_month) FROM lines) - to_months(back))::DATE,
        {total("sales_amount", "FILTER (ago = back)")},
        sum(sales_amount) FILTER (ago > 2) / (SELECT max(ago) - 2 FROM lines) AS earlier_mean
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM lines)
    GROUP BY product_category, product_sub_category, back HAVING max(ago) > 2"""


def test_forecast_beats_monthly_mean_baseline(spark, large_sample_dir):
    forecast_pdf = to_pandas(forecast.monthly_sales_forecast(spark, large_sample_dir))
    baseline_error = sum(
        abs(actual - mean)
        for *_, actual, mean in query(large_sample_dir, HELD_OUT_SALES)
    )
    assert (
        forecast_pdf.forecast_sales - forecast_pdf.actual_sales
    ).abs().sum() <= 0.8 * baseline_error


def test_future_forecast_beats_monthly_mean_baseline(spark, large_sample_dir):
    join_and_filter = f"""LEFT JOIN {DEDUPLICATED_PRODUCTS} USING (product_key)
        WHERE order_date IS NOT NULL AND isfinite(sales_amount)"""
    group_columns = "product_category, product_sub_category"
    month_count_sql = "(SELECT date_diff('month', min(order_date), max(order_date)) + 1 FROM fact_orders)"
    monthly_means, actual_sales = (
        {
            row[:-1]: row[-1]
            for row in query(large_sample_dir, f"{sql} {join_and_filter} GROUP BY ALL")
        }
        for sql in (
            f"SELECT {group_columns}, sum(sales_amount / {month_count_sql}) FROM fact_orders",
            f"SELECT {group_columns}, date_trunc('month', order_date)::DATE, sum(sales_amount)"
            f" FROM ({MERGED_FACT})",
        )
    )
    rows = collect_tuples(
        forecast.sales_forecast_coming_months(spark, large_sample_dir)
    )
    assert len(rows) == 3 * len(monthly_means)
    baseline_error = sum(
        abs(monthly_means[row[:2]] - actual_sales.get(row[:3], 0)) for row in rows
    )
    assert (
        sum(abs(row[3] - actual_sales.get(row[:3], 0)) for row in rows)
        <= 0.7 * baseline_error
    )


def test_forecast_covers_every_sub_category_in_training_data(spark, odd_dir):
    forecast_df = forecast.monthly_sales_forecast(spark, odd_dir)
    expected = [row[:4] for row in query(odd_dir, HELD_OUT_SALES)]
    assert_same_rows(forecast_df.drop("forecast_sales"), expected)
    assert to_pandas(forecast_df).forecast_sales.between(0, 1e6).all()


def test_forecast_learns_seasonality_from_training_months_only(spark):
    def make_seasonal_inputs(last_december):
        december_sales = {2020: 200, 2021: 200, 2022: 200, 2023: last_december}
        lines = [
            make_fact_row(
                order_date=date(year, month, 9),
                sales_amount=peak if month == 12 else 100,
            )
            for year, peak in december_sales.items()
            for month in range(1, 13)
        ]
        star = make_star_schema(spark, lines)
        return star.fact_orders, star.dim_products

    backtest_pdf = to_pandas(
        forecast.sales_forecast(*make_seasonal_inputs(last_december=9999))
    )
    assert list(backtest_pdf.forecast_sales) == pytest.approx([100, 100, 200], rel=0.06)
    future_pdf = to_pandas(
        forecast.coming_months(*make_seasonal_inputs(last_december=200), horizon=1)
    )
    assert list(future_pdf.order_month) == [date(2024, 1, 1)]
    assert list(future_pdf.forecast_sales) == pytest.approx([100], rel=0.06)


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    purchases = defaultdict(set)
    baskets = defaultdict(set)
    lines = query(
        odd_dir, "SELECT customer_key, order_id, product_key FROM fact_orders"
    )
    for customer, order, product in lines:
        purchases[customer] |= {product} - {None}
        if order is not None and product is not None:
            baskets[order].add(product)
    order_counts = Counter(product for basket in baskets.values() for product in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    rules = {
        pair: count / (order_counts[pair[0]] + 10)
        for pair, count in pair_counts.items()
        if count >= 3
    }

    decay_weight_sql = """SELECT {}, 0.5 ^ ((max(max(order_date)) OVER () - coalesce(max(order_date),
            min(min(order_date)) OVER ())) / 180) * (order_id IS NOT NULL)::INT
        FROM fact_orders WHERE product_key IS NOT NULL GROUP BY 1, order_id"""
    total_weight = sum(
        weight for _, weight in query(odd_dir, decay_weight_sql.format("order_id"))
    )
    popularity = Counter()
    for product, weight in query(odd_dir, decay_weight_sql.format("product_key")):
        popularity[product] += weight / total_weight

    def score_product(purchased, product):
        confidences = (rules.get((antecedent, product), 0) for antecedent in purchased)
        confidence_sum = sum(
            confidence for confidence in confidences if confidence >= 0.1
        )
        return popularity[product] + 0.1 * confidence_sum / max(len(purchased), 1)

    catalogue = set().union(*purchases.values())
    expected = []
    for customer, purchased in purchases.items():
        top_scores = sorted(
            (score_product(purchased, product) for product in catalogue - purchased),
            reverse=True,
        )[:5]
        expected += [
            (customer, rank, score) for rank, score in enumerate(top_scores, start=1)
        ]
    actual = collect_tuples(recommendations.product_recommendations(spark, odd_dir))
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score in actual], expected
    )
    for customer, _, product, score in actual:
        assert product not in purchases[customer]
        assert score == pytest.approx(score_product(purchases[customer], product))


def count_model_and_baseline_hits(spark, data_dir, is_holdout, scoring):
    """Count the holdout purchases predicted by the recommender and by a popularity baseline."""
    fact_df = read_table(spark, data_dir, "fact_orders").where(
        "product_key IS NOT NULL"
    )
    train_pairs, holdout_pairs, recommended_pairs = (
        set(collect_tuples(df.select("customer_key", "product_key")))
        for df in (
            fact_df.where(~is_holdout),
            fact_df.where(is_holdout),
            recommendations.recommend(fact_df.where(~is_holdout), scoring=scoring),
        )
    )
    popular_products = [
        product
        for product, _ in Counter(product for _, product in train_pairs).most_common(99)
    ]
    baseline_pairs = set()
    for customer in {customer for customer, _ in train_pairs}:
        baseline_pairs.update(
            [
                (customer, p)
                for p in popular_products
                if (customer, p) not in train_pairs
            ][:5]
        )
    return len(recommended_pairs & holdout_pairs), len(baseline_pairs & holdout_pairs)


def test_association_rules_beat_popularity_baseline_on_holdout(spark, large_sample_dir):
    is_holdout = F.pmod(F.hash("customer_key", "product_key"), 5) == 0
    scoring = recommendations.ScoringSettings(
        half_life_days=float("inf"), rule_weight=1
    )
    model_hits, baseline_hits = count_model_and_baseline_hits(
        spark, large_sample_dir, is_holdout, scoring
    )
    assert model_hits > 1.1 * baseline_hits


def test_recommendations_match_or_beat_popularity_on_temporal_holdout(
    spark, large_sample_dir
):
    is_holdout = F.col("order_date") >= date(2019, 5, 1)
    scoring = recommendations.ScoringSettings()
    model_hits, baseline_hits = count_model_and_baseline_hits(
        spark, large_sample_dir, is_holdout, scoring
    )
    assert model_hits >= baseline_hits


def test_recommends_popular_products_to_cold_start_customer(spark):
    fact_df = make_fact_df(
        spark, make_fact_row(), make_fact_row(customer_key="new", product_key=None)
    )
    assert collect_tuples(recommendations.recommend(fact_df)) == [("new", 1, "p1", 1.0)]
