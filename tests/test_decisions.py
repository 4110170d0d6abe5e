"""User SQL, the region dashboard, failure risks and the rollout plan."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from golden import golden_raw
from pyspark.sql import functions as F

from parcelpulse.functions import is_failed
from parcelpulse.operators import cleaning, measures, risk, rollout
from parcelpulse.plans import region_dashboard
from parcelpulse.plans import table_queries as tq
from parcelpulse.plans.sql_text import answer_sql_text
from parcelpulse.schema import CLEAN_SCHEMA


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_deliveries(golden_raw(spark)).cache()


def test_sql_text_joins_tables_and_names_can_be_reused(spark, clean):
    owners = spark.createDataFrame([("Carrier A", "Ann"), ("Carrier B", "Bo")], "carrier string, owner string")
    text = "SELECT owner, count(*) AS n FROM lines JOIN owners USING (carrier) GROUP BY owner ORDER BY owner"
    first = answer_sql_text(spark, text, {"lines": clean, "owners": owners})
    assert [tuple(r) for r in first.collect()] == [("Ann", 4), ("Bo", 3)]
    again = answer_sql_text(spark, text, {"owners": owners.where("owner = 'Bo'")})
    assert [tuple(r) for r in again.collect()] == [("Bo", 3)]
    assert [tuple(r) for r in first.collect()] == [("Ann", 4), ("Bo", 3)]


def test_dashboard_answers_any_choice_of_regions(spark, clean, scratch):
    region_dashboard.publish_region_dashboard(clean, scratch)
    region_dashboard.publish_region_dashboard(clean, scratch)
    for regions in ([], ["West"], ["West", "Mid-Atlantic"], ["Nowhere"]):
        kept = clean.where(F.col("region").isin(*regions)) if regions else clean
        read = lambda visual: sorted(map(repr, region_dashboard.read_visual(spark, scratch, visual, regions).collect()))
        assert read("cards") == sorted(map(repr, measures.kpi_cards(kept).collect()))
        by_carrier = measures.evaluate_measures(kept, ["deliveries", "avg_lead_time_days"], by=["carrier"])
        assert read("carrier_table") == sorted(map(repr, by_carrier.collect()))
        bars = measures.evaluate_measures(kept, ["deliveries", "failure_rate"], by=["region", "carrier"])
        assert read("failure_bars") == sorted(map(repr, bars.collect()))
        causes = measures.evaluate_measures(kept, ["deliveries"], by=["failure_reason_code"], where=is_failed())
        assert read("root_causes") == sorted(map(repr, causes.collect()))


def _deliveries(spark, groups):
    """Made-up clean deliveries: (region, carrier, distance, deliveries, failures)."""
    rows = []
    for region, carrier, miles, n, failures in groups:
        for i in range(n):
            status, code = ("Failed - Wrong Address", "ADDR_ERR") if i < failures else ("Delivered", None)
            rows.append((len(rows), 1, region, carrier, None, None, None, status, code, None, miles))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_risk_of_known_and_unseen_groups(spark):
    model = risk.learn_failure_risk(_deliveries(spark, [("R", "A", 10, 400, 200), ("S", "B", None, 400, 0)])).cache()
    new = [("R", "A", 10, 1, 1), ("S", "B", None, 1, 0), ("R", "New", 10, 1, 0), ("New", "A", 950, 1, 0), (None, None, None, 1, 0)]
    found = {r.delivery_id: r.failure_risk for r in risk.score_failure_risk(_deliveries(spark, new), model).collect()}
    assert found[0] == pytest.approx(0.5, abs=0.01) and found[1] == pytest.approx(0, abs=0.01)
    assert found[2] == found[4] == 0.25
    assert found[3] == pytest.approx((200 + 50 * 0.25) / 450)
    nothing = risk.learn_failure_risk(spark.createDataFrame([], CLEAN_SCHEMA))
    assert {r.failure_risk for r in risk.score_failure_risk(_deliveries(spark, new), nothing).collect()} == {0.5}


def test_risk_is_calibrated_and_ranks_like_the_pair_share(spark, data_root):
    folder = f"{data_root}/sf0.01"
    failed = F.coalesce(is_failed(), F.lit(False)).cast("int").alias("failed")
    rows = tq.clean_from(spark, folder).select("delivery_id", "region", "carrier", "ship_date", failed).toPandas()
    new = rows.ship_date >= dt.date.fromisoformat(tq.RISK_FROM)
    earlier, later = rows[~new & rows.ship_date.notna()], rows[new]
    share = earlier.groupby(["region", "carrier"]).failed.mean().rename("share").reset_index()
    scored = later.merge(tq.failure_risk_scores(spark, folder).toPandas(), on="delivery_id").merge(share, how="left", on=["region", "carrier"])
    assert len(scored) == len(later) >= 5000 and scored.failure_risk.between(0, 1).all()
    assert abs(scored.failure_risk.mean() - scored.failed.mean()) <= 0.02

    def ranking(score):
        n = scored.failed.sum()
        return (score.rank()[scored.failed == 1].sum() - n * (n + 1) / 2) / (n * (len(scored) - n))

    assert ranking(scored.failure_risk) >= ranking(scored.share.fillna(earlier.failed.mean())) - 0.02


def test_rollout_plan_has_the_highest_total_value(spark):
    clean = _deliveries(spark, [("R", "A", 1, 20, 10), ("R", "B", 1, 16, 4), ("S", "A", 1, 30, 15), ("S", "B", 1, 15, 1), ("T", "A", 1, 9, 9)])
    prices = spark.createDataFrame([("ADDR_ERR", Decimal("10.00"), True)], "failure_reason_code string, unit_cost decimal(12,2), addressable boolean")
    schema = "scenario string, adoption decimal(12,2), effectiveness decimal(12,2), cost_per_delivery decimal(12,2)"
    cases = [("some", "0.33", "0.50", "1.00"), ("all", "1.00", "0.80", "0.60"), ("dear", "0.50", "0.10", "9.00")]
    scenarios = spark.createDataFrame([(name, *map(Decimal, values)) for name, *values in cases], schema)
    plan = rollout.fix_rollout_plan(clean, prices, scenarios).collect()
    assert len(plan) == 15
    assert {(r.region, r.carrier): r.priority for r in plan} == {("R", "A"): 1, ("S", "A"): 2, ("R", "B"): 3, ("S", "B"): 4, ("T", "A"): None}
    pairs = [(20, 100), (16, 40), (30, 150), (15, 10)]
    for name, adoption, effectiveness, cost in cases:
        rows = [r for r in plan if r.scenario == name]
        room = 90 * float(adoption)
        assert sum(r.treated_deliveries for r in rows) <= Decimal(room)
        best = 0.0
        # The best plan fills pairs in some order, so trying every order finds it.
        for order in itertools.permutations(pairs):
            for last in range(len(order) + 1):
                left, value = room, 0.0
                for n, saved in order[:last]:
                    treated = min(n, left)
                    left -= treated
                    value += treated * (saved * float(effectiveness) / n - float(cost))
                best = max(best, value)
        assert sum(r.net_value for r in rows) == pytest.approx(best)
