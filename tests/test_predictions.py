"""Model quality on data after the cutoff, and checks that this data never leaks into training."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shoptrail.plans import predictions, sessions
from shoptrail.plans.inputs_sql import ACTIONS_CTE, SESSION_WINDOW_SPEC
from tests.messy_shop import PRODUCTS, make_messy_tables
from tests.support import (
    make_action,
    append_rows,
    assert_rows,
    collect_rows,
    run_sql,
    utc,
)

CUTOFF = "TIMESTAMP '2019-09-23'"

# For each job, the key columns followed by the prediction column.
PREDICTED_COLUMNS = {
    "purchase_propensity": ["session_id", "score"],
    "user_return_prediction": ["user_id", "score"],
    "product_recommendations": ["user_id", "rank_no", "product_id"],
    "related_products": ["product_id", "rank_no", "related_product_id"],
    "next_page_prediction": ["page_id", "predicted_page"],
    "keyword_category_prediction": ["keyword", "predicted_category_id"],
    "hourly_traffic_forecast": ["city_id", "hour_start", "forecast"],
}

LABELED_SEARCHES_SQL = f"""
    SELECT search_keyword, category FROM (FROM actions WHERE search_keyword IS NOT NULL) s
    ASOF JOIN (
        SELECT session_id, action_time, min(click_category_id) AS category FROM actions
        WHERE click_category_id IS NOT NULL GROUP BY ALL) c
    ON s.session_id = c.session_id AND s.action_time < c.action_time
    WHERE s.action_time >= {CUTOFF} AND c.action_time <= s.action_time + INTERVAL 300 SECONDS"""


def run_query(shop, sql):
    return collect_rows(run_sql(shop, f"WITH {ACTIONS_CTE} {sql}"))


def area_under_curve(scored_df, label_col):
    pdf = scored_df.toArrow().to_pandas()
    assert pdf.score.between(0, 1).all()
    positives = pdf[label_col].sum()
    rank_sum = pdf.score.rank()[pdf[label_col]].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(pdf) - positives)
    )


def collect_ranked_lists(ranked_df):
    ranked_lists = defaultdict(list)
    for key, rank, product in sorted(collect_rows(ranked_df)):
        ranked_lists[key].append(product)
        assert rank == len(ranked_lists[key])
    return ranked_lists


@pytest.fixture(scope="module")
def shop(sample_shop):
    return sample_shop(0.1)


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """The messy shop dataset with extra actions after 2019-10-04, in existing and new sessions."""
    tables = make_messy_tables()
    session_ids = sorted(
        {row["session_id"] for row in tables["user_visit_action"] if row["session_id"]}
    )
    extra_fields = dict(
        search_keyword="zorvik",
        click_category_id=77,
        click_product_id=5,
        pay_product_ids="5",
    )
    tables["user_visit_action"] += [
        make_action(
            session_id,
            utc("2019-10-05") + timedelta(seconds=n),
            42,
            n % 5,
            city_id=1,
            **extra_fields,
        )
        for session_id in [*session_ids, "new"]
        for n in range(10)
    ]
    return append_rows(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize("name", PREDICTED_COLUMNS)
def test_future_actions_do_not_leak_into_predictions(
    spark, messy_shop, other_future, side_by_side
):
    def collect_predictions(name, data_dir):
        result_df = getattr(predictions, name)(spark, data_dir).select(
            PREDICTED_COLUMNS[name]
        )
        return {row[:-1]: row[-1] for row in collect_rows(result_df)}

    def assert_no_leakage(name):
        before = collect_predictions(name, messy_shop)
        after = collect_predictions(name, other_future)
        assert before and {key: after[key] for key in before} == pytest.approx(
            before, abs=1e-9
        )

    side_by_side(assert_no_leakage)


def test_purchase_propensity(spark, shop):
    scored_df = predictions.purchase_propensity(spark, shop)
    labels_sql = f"""SELECT session_id, bool_or(len(pay_product_ids) > 0) FROM actions
        GROUP BY session_id HAVING min(action_time) >= {CUTOFF}"""
    assert_rows(scored_df.drop("score"), run_query(shop, labels_sql))
    assert area_under_curve(scored_df, "paid") > 0.68


def test_return_prediction(spark, shop):
    scored_df = predictions.user_return_prediction(spark, shop)
    labels_sql = f"""SELECT user_id, bool_or(action_time >= {CUTOFF} AND action_time < '2019-10-07')
        FROM actions WHERE user_id IS NOT NULL
            GROUP BY user_id HAVING min(action_time) < {CUTOFF}"""
    assert_rows(scored_df.drop("score"), run_query(shop, labels_sql))
    assert area_under_curve(scored_df, "returned") > 0.72


def test_segments_explain_most_of_the_variance(spark, shop):
    segments_df = predictions.user_segments(spark, shop)
    action_rates_sql = """SELECT user_id,
        avg((search_keyword NOTNULL)::INT), avg((click_product_id NOTNULL)::INT),
        avg((len(order_product_ids) > 0)::INT), avg((len(pay_product_ids) > 0)::INT)
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_rows(segments_df.drop("segment"), run_query(shop, action_rates_sql))
    pdf = segments_df.drop("user_id").toArrow().to_pandas()
    features = pdf.drop(columns="segment")
    within_cluster_sse = (
        ((features - pdf.groupby("segment").transform("mean")) ** 2).sum().sum()
    )
    assert set(pdf.segment) == set(range(5))
    assert within_cluster_sse < 0.25 * ((features - features.mean()) ** 2).sum().sum()


def test_users_with_identical_features_share_one_segment(spark, tmp_path):
    actions = [make_action("s", "2019-09-01 10:00:00", user=user) for user in (1, 2, 3)]
    segments_df = predictions.user_segments(
        spark, append_rows(tmp_path, user_visit_action=actions)
    )
    assert_rows(segments_df.select("user_id", "segment"), [(1, 0), (2, 0), (3, 0)])


def get_clicked_products(shop, cutoff_op):
    clicks_by_user = defaultdict(Counter)
    sql = f"SELECT user_id AS u, click_product_id AS p FROM actions WHERE action_time {cutoff_op} {CUTOFF}"
    for user, product in run_query(shop, f"{sql} AND u NOTNULL AND p NOTNULL"):
        clicks_by_user[user][product] += 1
    return clicks_by_user


def test_recommends_ten_unseen_products_or_all_remaining(spark, tmp_path):
    heavy_user_actions = [
        make_action(
            "thorough", "2019-09-02 10:00:00", user=user, click_product_id=product
        )
        for user, num_skipped in ((600, 0), (601, 4))
        for product in PRODUCTS[num_skipped:]
    ]
    data_dir = append_rows(
        tmp_path,
        user_visit_action=make_messy_tables()["user_visit_action"] + heavy_user_actions,
    )
    train_clicks = get_clicked_products(data_dir, "<")
    catalog = set().union(*train_clicks.values())
    recs = collect_ranked_lists(predictions.product_recommendations(spark, data_dir))
    assert set(recs) <= set(train_clicks) and any(
        len(catalog - set(clicked)) < 10 for clicked in train_clicks.values()
    )
    for user, clicked in train_clicks.items():
        assert len(set(recs[user]) & (catalog - set(clicked))) == len(recs[user])
        assert len(recs[user]) == min(10, len(catalog - set(clicked)))


def test_recommendations_beat_popularity_baseline(spark, shop):
    train_clicks = get_clicked_products(shop, "<")
    holdout_clicks = get_clicked_products(shop, ">=")
    popularity = Counter()
    for clicked in train_clicks.values():
        popularity.update(clicked)
    popular_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        u: [p for p in popular_products[: len(clicked) + 10] if p not in clicked][:10]
        for u, clicked in train_clicks.items()
    }

    def count_hits(recs):
        return sum(
            product in holdout_clicks[user]
            for user, products in recs.items()
            for product in products
        )

    assert count_hits(
        collect_ranked_lists(predictions.product_recommendations(spark, shop))
    ) > 1.5 * count_hits(baseline)


def test_related_products_beat_popularity_baseline(spark, shop):
    train_clicks_sql = (
        f"FROM actions WHERE click_product_id NOTNULL AND action_time < {CUTOFF}"
    )
    catalog = [
        p
        for p, in run_query(
            shop,
            f"SELECT click_product_id {train_clicks_sql} GROUP BY 1 ORDER BY -count(*), 1",
        )
    ]
    transitions = run_query(
        shop,
        f"""SELECT click_product_id AS a, lead(a) OVER (
            PARTITION BY session_id ORDER BY action_time, a) b
        FROM actions WHERE a IS NOT NULL QUALIFY a <> b AND action_time >= {CUTOFF}""",
    )
    recs = collect_ranked_lists(predictions.related_products(spark, shop))
    assert set(recs) == set(catalog)
    assert all(len(set(related) - {product}) == 10 for product, related in recs.items())
    baseline_hits = sum(
        a in recs and b in [p for p in catalog[:11] if p != a][:10]
        for a, b in transitions
    )
    assert sum(b in recs.get(a, ()) for a, b in transitions) > 3 * baseline_hits


def test_next_page_rows_and_accuracy(spark, shop, messy_shop):
    transitions_sql = f"""SELECT session_id, row_number() OVER w, page_id, lead(page_id) OVER w AS next_page
        FROM actions WINDOW w AS {SESSION_WINDOW_SPEC}
            QUALIFY next_page NOTNULL AND action_time >= {CUTOFF}"""
    for data_dir in (messy_shop, shop):
        result = predictions.next_page_prediction(spark, data_dir).toArrow()
        assert_rows(
            result.drop_columns("predicted_page"), run_query(data_dir, transitions_sql)
        )
    pdf = result.to_pandas()
    assert pdf.predicted_page.notna().all()
    assert (
        pdf.predicted_page == pdf.next_page
    ).sum() > 2.3 * pdf.next_page.value_counts().max()


def test_keyword_rows_and_accuracy(spark, shop, messy_shop):
    for data_dir in (messy_shop, shop):
        labeled = run_query(data_dir, LABELED_SEARCHES_SQL)
        rows = collect_rows(predictions.keyword_category_prediction(spark, data_dir))
        assert {keyword: n for keyword, n, _ in rows} == Counter(
            keyword for keyword, _ in labeled
        )
    predicted = {keyword: category for keyword, _, category in rows}
    assert None not in predicted.values()
    assert sum(predicted[keyword] == label for keyword, label in labeled) > 0.75 * len(
        labeled
    )


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, shop):
    hourly_sql = """SELECT city_id, date_trunc('hour', action_time) {}, count(DISTINCT session_id)
        FROM actions"""
    actual, last_week = (
        Counter(
            {
                (city, hour): n
                for city, hour, n in run_query(
                    shop, f"{hourly_sql.format(shift)} GROUP BY ALL"
                )
            }
        )
        for shift in ("", "+ INTERVAL 7 DAYS")
    )
    forecasts = collect_rows(predictions.hourly_traffic_forecast(spark, shop))
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 36 * 168
    assert all(row[2] == actual[row[:2]] and row[3] >= 0 for row in forecasts)
    observed = [row[2] for row in forecasts]
    error = math.dist(observed, [row[3] for row in forecasts])
    assert error < 0.75 * math.dist(observed, [last_week[row[:2]] for row in forecasts])


def test_forecast_uses_history_of_any_age(spark, tmp_path):
    rows = [
        make_action(f"s{n}", f"2018-06-{day:02} 9:00:00", city_id=1)
        for day in range(1, 26)
        for n in "ab"
    ]
    cities = [dict(city_id=1, city_name="a", province_id=1, province_name="b")]
    shop = append_rows(tmp_path, user_visit_action=rows, city_info=cities)
    forecast_df = predictions.hourly_traffic_forecast(spark, shop).where("forecast > 0")
    assert_rows(forecast_df.select("forecast"), [(2.0,)] * 7)


def test_bot_sessions_have_highest_anomaly_scores(spark, shop):
    scores = (
        predictions.session_anomaly_scores(spark, shop)
        .toArrow()
        .to_pandas()
        .set_index("session_id")
    )
    bot_session_ids = [
        row.session_id for row in sessions.robot_sessions(spark, shop).collect()
    ]
    assert scores.score.idxmax() == scores.step_length.idxmax()
    assert scores.score.rank(pct=True)[bot_session_ids].min() > 0.99
