"""Test models against reference solutions, simulated effects and held-out data."""

import csv
from datetime import date

import numpy as np
import pytest

from packlens import plans
from packlens.config import KPIS, SUBSCRIBER_KEY_COLUMNS
from packlens.operators.scoring import Scorecard
from packlens.plans.statements import get_sql_path
from packlens.session import create_local_dataframe
from tests.support import (
    area_under_curve,
    assert_same_rows,
    query_to_pandas,
    read_output_lines,
    filter_tables,
    write_tables,
)


def read_quality_report(output_dir):
    _, *rows = csv.reader(read_output_lines(output_dir / "quality"))
    return {row[0]: float(row[-1]) for row in rows}


def test_ridge_coefficients_match_least_squares_solution(spark, odd_dir):
    scaled = query_to_pandas(
        odd_dir, get_sql_path(plans.scaled_kpis).read_text()
    ).dropna()
    terms = [kpi for kpi in KPIS if kpi != "net_arpu"]
    expected = []
    for circle, rows in scaled.groupby("circle"):
        design = np.column_stack([rows[terms], np.ones(len(rows))])
        penalty = np.sqrt(0.001 * len(rows)) * np.eye(12, 13)
        weights = np.linalg.lstsq(
            np.vstack([design, penalty]), [*rows.net_arpu, *[0] * 12]
        )[0]
        r_squared = 1 - np.mean((design @ weights - rows.net_arpu) ** 2) / np.var(
            rows.net_arpu
        )
        for term, weight in zip([*terms, "intercept"], weights):
            expected.append((circle, term, weight, len(rows), r_squared))
    assert_same_rows(plans.net_arpu_drivers(spark, odd_dir).collect(), expected)


def test_loss_risk_beats_lowest_spend_baseline_on_held_out_folds(
    spark, sample_dir, tmp_path
):
    scores = plans.loss_risk_scores(spark, sample_dir, output_dir=tmp_path).toPandas()
    spend = query_to_pandas(
        sample_dir,
        "SELECT DISTINCT circle, msisdn, bonus_rchg_amt + non_bonus_rchg_amt AS spend FROM pooled",
    )
    scores = scores.merge(spend, validate="1:1")
    expected = {
        "model": area_under_curve(scores.risk, scores.is_loss),
        "lowest_spend": area_under_curve(-scores.spend, scores.is_loss),
    }
    assert expected["model"] > expected["lowest_spend"]
    assert scores.risk.mean() == pytest.approx(scores.is_loss.mean(), abs=0.05)
    assert read_quality_report(tmp_path) == pytest.approx(expected)


def test_loss_risk_scores_each_subscriber_once_in_equal_sized_folds(spark, odd_dir):
    scores = plans.loss_risk_scores(spark, odd_dir).toPandas()
    expected = query_to_pandas(
        odd_dir,
        """SELECT circle, msisdn, bool_or(net_arpu <= 0)
           FROM pooled WHERE net_arpu IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        scores.iloc[:, :3].itertuples(index=False), expected.itertuples(index=False)
    )
    sizes = scores.fold.value_counts()
    assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1
    assert scores.risk.between(0, 1).all()


@pytest.mark.parametrize(
    "examples",
    [[(1.0, 1.0, True)], [(x, 1.0, x > 2) for x in (0.0, 1.0, 4.0, 5.0)]],
    ids=["one outcome", "separable with a constant feature"],
)
def test_scorecard_fits_degenerate_training_data(spark, examples):
    df = create_local_dataframe(
        spark, examples, "x double, constant double, happened boolean"
    )
    scorecard = Scorecard.fit(df, ["x", "constant"], "happened")
    for label, probability in df.select("happened", scorecard.probability()).collect():
        assert (probability > 0.5) == label


def test_gateway_outlier_does_not_flip_scorecard_weight_sign(spark):
    examples = [(x / 100, x < 300) for x in range(1000)] + [(1e8, True)]
    df = create_local_dataframe(spark, examples, "spend double, is_loss boolean")
    assert Scorecard.fit(df, ["spend"], "is_loss").weights["spend"] < -1


def test_lapse_scores_generalize_to_next_month(spark, sample_dir, tmp_path):
    scores = plans.pack_lapse_scores(spark, sample_dir, output_dir=tmp_path).toPandas()
    labels = query_to_pandas(
        sample_dir,
        """SELECT circle, msisdn, count(*) FILTER (event_month = '2014-11') AS packs,
                  count(*) FILTER (event_month = '2014-12') = 0 AS lapsed
           FROM tenured_packs GROUP BY ALL HAVING packs > 0""",
    )
    joined = scores.merge(labels, validate="1:1")
    assert len(joined) == len(scores) == len(labels)
    expected = {
        "model": area_under_curve(joined.score, joined.lapsed),
        "fewest_packs": area_under_curve(-joined.packs, joined.lapsed),
    }
    assert expected["model"] > expected["fewest_packs"] - 0.03
    assert joined.score.mean() == pytest.approx(joined.lapsed.mean(), abs=0.05)
    assert read_quality_report(tmp_path) == pytest.approx(expected)


def test_future_data_does_not_leak_into_scores_or_offers(
    spark, odd_dir, odd_tables, tmp_path
):
    def is_before_cutoff(row):
        text = " ".join(value for value in row.values() if isinstance(value, str))
        return not any(
            prefix in f" {text}" for prefix in ("2014-12-", " 201412", " 12-")
        )

    sources = [
        odd_dir,
        write_tables(tmp_path, filter_tables(odd_tables, is_before_cutoff)),
    ]
    full_df, cutoff_df = (plans.pack_lapse_scores(spark, source) for source in sources)
    assert (
        cutoff_df.where("NOT lapsed").isEmpty()
        and not full_df.where("NOT lapsed").isEmpty()
    )
    assert_same_rows(
        full_df.drop("lapsed").collect(), cutoff_df.drop("lapsed").collect()
    )
    offer_dfs = [plans.pack_recommendations(spark, source) for source in sources]
    assert_same_rows(*(df.collect() for df in offer_dfs))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_recommendations_are_new_packs_and_beat_best_sellers(
    request, spark, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    offers = plans.pack_recommendations(
        spark, input_dir, output_dir=tmp_path
    ).toPandas()
    offers_by_key = dict(
        iter(offers.sort_values("offer_rank").groupby(SUBSCRIBER_KEY_COLUMNS))
    )
    training = query_to_pandas(
        input_dir,
        """SELECT DISTINCT circle, msisdn, denomination
           FROM tenured_packs SEMI JOIN cohort USING (circle, msisdn)
           WHERE denomination > 0 AND event_month < '2014-12'""",
    )
    holdout = query_to_pandas(
        input_dir, "FROM tenured_packs WHERE event_month = '2014-12'"
    )
    holdout_purchases = set(zip(holdout.circle, holdout.msisdn, holdout.denomination))
    buyer_counts = training.value_counts(["circle", "denomination"]).items()
    best_sellers = [
        pack for pack, _ in sorted(buyer_counts, key=lambda item: (-item[1], item[0]))
    ]
    hits = {"model": 0, "best_sellers": 0}
    for key, seen in (
        training.groupby(SUBSCRIBER_KEY_COLUMNS).denomination.agg(set).items()
    ):
        unseen = [
            pack
            for circle, pack in best_sellers
            if circle == key[0] and pack not in seen
        ]
        rows = offers_by_key.pop(key)
        assert rows.offer_rank.tolist() == [1, 2, 3][: len(unseen)]
        assert rows.denomination.is_unique and set(rows.denomination) <= set(unseen)
        assert rows.score.is_monotonic_decreasing
        hits["model"] += sum(
            (*key, pack) in holdout_purchases for pack in rows.denomination
        )
        hits["best_sellers"] += sum(
            (*key, pack) in holdout_purchases for pack in unseen[:3]
        )
    assert not offers_by_key
    assert read_quality_report(tmp_path) == hits
    if tables == "sample_dir":
        assert hits["model"] > 1.5 * hits["best_sellers"]


def test_recommends_pack_from_rare_pair(spark, tmp_path):
    # Synthetic baskets: packs 777 and 778 co-occur for only two of 4,003 subscribers.
    baskets = [(777,), (777, 778), (777, 778), *[(14, 25, 29, 49)] * 4000]
    tables = {"recharge_lines": [], "subscriber_master": []}
    for index, basket in enumerate(baskets):
        key = f"0555{index:06d}"
        tables["subscriber_master"].append(
            {"circle": "KL", "msisdn": key, "aon": "500"}
        )
        for pack in basket:
            tables["recharge_lines"].append(
                {"circle": "KL", "line": f"{key},2014-11-03,{pack}"}
            )
    offers_df = plans.pack_recommendations(spark, write_tables(tmp_path, tables))
    subscriber_offers = (
        offers_df.where("msisdn = '0555000000'").orderBy("offer_rank").collect()
    )
    assert [row.denomination for row in subscriber_offers] == [778, 14, 25]


def test_uplift_recovers_simulated_effect_despite_confounding(spark, tmp_path):
    # Synthetic subscribers: heavy callers gain 200 minutes regardless of adoption and are more
    # likely to adopt pack 14, whose true effect is +30 minutes and -5 net revenue.
    rng = np.random.default_rng(4)
    tables = {
        "recharge_lines": [],
        "voice_records": [],
        "subscriber_master": [],
        "arpu_lines": [],
    }
    for index in range(800):
        key, is_heavy = f"0555{index:06d}", index % 2
        is_adopter = rng.random() < (0.8 if is_heavy else 0.2)
        pre_minutes = 500 if is_heavy else 30
        post_minutes = pre_minutes + 200 * is_heavy + 30 * is_adopter + rng.normal(0, 3)
        tables["subscriber_master"].append(
            {"circle": "KL", "msisdn": key, "aon": "500"}
        )
        for day, minutes in (("10-15-14", pre_minutes), ("11-15-14", post_minutes)):
            record = {
                "circle": "KL",
                "raw_msisdn": key,
                "event_date": day,
                "f6": f"{minutes:.2f}",
            }
            tables["voice_records"].append(record)
        for month, net_arpu in ((11, 50), (12, 50 - 5 * is_adopter)):
            line = {"line_id": 100 * index + month, "line": f"{key}|90|{net_arpu}|500"}
            tables["arpu_lines"].append({"file_date": date(2014, month, 5), **line})
        if is_adopter:
            tables["recharge_lines"].append(
                {"circle": "KL", "line": f"{key},2014-11-03,14"}
            )
    rows = plans.pack_usage_uplift(spark, write_tables(tmp_path, tables)).collect()
    effects = {row.measure: row for row in rows}
    minutes = effects["total_og"]
    assert minutes.adopters == minutes.matched_adopters == len(tables["recharge_lines"])
    assert minutes.adopters + minutes.controls == 800
    assert minutes.adopter_change > 150 and minutes.uplift == pytest.approx(30, abs=0.9)
    assert (effects["net_arpu"].uplift, effects["sms"].uplift) == pytest.approx((-5, 0))


def test_uplift_counts_all_adopters_in_dirty_feeds(spark, odd_dir):
    expected = query_to_pandas(
        odd_dir,
        """SELECT circle, denomination, count(*) FROM (
               SELECT circle, msisdn, denomination FROM tenured_packs
               WHERE event_month IN ('2014-10', '2014-11')
               GROUP BY ALL HAVING min(event_month) = '2014-11'
           ) GROUP BY ALL""",
    )
    uplift_df = plans.pack_usage_uplift(spark, odd_dir).where("measure = 'sms'")
    counts = uplift_df.select("circle", "denomination", "adopters").collect()
    assert_same_rows(counts, expected.itertuples(index=False))
