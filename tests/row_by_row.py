"""Sequential reference implementation of the bandit, used to verify the distributed version."""

from collections.abc import Iterator
from itertools import groupby
from statistics import fmean
from typing import NamedTuple

from voltfare.config import ALLOWED_TARIFFS
from voltfare.operators.policy import PRIOR_POLICY, Policy


class Episode(NamedTuple):
    number: int
    best: dict[str, int]
    decisions: list[dict]
    after: Policy

    def headline(
        self, queue: float = 0.0, elasticity: float = -0.3
    ) -> dict[str, float]:
        """Return the episode's unrounded headline metrics."""
        rows = self.decisions
        avg_tariff = fmean(
            [r["tariff"] for r in rows], [r["total_volume"] for r in rows]
        )
        before = fmean(r["predicted_util"] for r in rows)
        after = fmean(r["after"] for r in rows)
        offpeak = [
            r for r in rows if r["pricing_action"] == "discount" and r["total_volume"]
        ]
        uplifts = [-elasticity * abs(r["change"]) for r in offpeak]
        return {
            "revenue_gain_pct": 100 * (9 * avg_tariff / 134.14 - 1),
            "charger_util_change": after - before,
            "offpeak_uplift_pct": (
                fmean(uplifts, [r["total_volume"] for r in offpeak]) if offpeak else 0
            ),
            "wait_reduction_minutes": 5 * queue * (1 - after / before) if before else 0,
            "customer_response_rate": elasticity * fmean(r["change"] for r in rows),
            "pricing_efficiency_score": avg_tariff,
        }


def compute_outcome(
    util: float, volume: float, tariff: float, elasticity: float
) -> dict[str, float]:
    revenue_gain_pct = round(100 * (9 * tariff / 134.14 - 1), 3) if volume else 0
    revenue_score = -1 + 0.5 * sum(
        revenue_gain_pct > threshold for threshold in (-25, -10, 0, 10)
    )
    price_change_pct = 100 * (tariff / 15 - 1)
    util_after = min(max(util * (1 + elasticity * price_change_pct / 100), 0), 1)
    util_score = min(max(10 * (util_after - util), -1), 1)
    weight = 0.8 if util < 0.3 else -0.6 if util > 0.8 else 0
    return {
        "change": price_change_pct,
        "after": util_after,
        "reward": (1 - abs(weight)) * revenue_score + weight * util_score,
    }


def simulate_episodes(
    rows: list[dict],
    start: Policy = PRIOR_POLICY,
    rate: float = 0.1,
    elasticity: float = -0.3,
) -> Iterator[Episode]:
    """Run the bandit over classified rows. ``explored`` rows keep their ``bandit_tariff_kwh``."""
    q_values = dict(start.q)
    action_counts = dict(start.n)
    sorted_rows = sorted(
        rows, key=lambda row: (row["episode"], row["grid_id"], row["hour"])
    )
    for episode, episode_rows in groupby(sorted_rows, key=lambda row: row["episode"]):
        q_snapshot, best_tariffs, decisions = dict(q_values), {}, []
        for util_bin, allowed in ALLOWED_TARIFFS.items():
            values = [round(q_snapshot[util_bin, tariff], 9) for tariff in allowed]
            best_tariffs[util_bin] = allowed[values.index(max(values))]
        for row in episode_rows:
            tariff = (
                row["bandit_tariff_kwh"]
                if row.get("explored")
                else best_tariffs[row["util_bin"]]
            )
            outcome = compute_outcome(
                row["predicted_util"], row["total_volume"], tariff, elasticity
            )
            key = (row["util_bin"], int(tariff))
            q_values[key] += rate * (outcome["reward"] - q_values[key])
            action_counts[key] += 1
            decisions.append(
                row | outcome | {"tariff": tariff, "q_before": q_snapshot[key]}
            )
        yield Episode(
            episode,
            best_tariffs,
            decisions,
            Policy(dict(q_values), dict(action_counts)),
        )


def assert_headline_metrics(row: dict, expected: dict[str, float]) -> None:
    """Assert that each metric in ``row`` matches ``expected`` to its reported precision."""
    decimals = {
        "charger_util_change": 4,
        "pricing_efficiency_score": 4,
        "wait_reduction_minutes": 2,
    }
    for name in row.keys() & expected.keys():
        tolerance = 0.5001 * 10 ** -decimals.get(name, 3)
        assert abs(row[name] - expected[name]) <= tolerance, (
            name,
            row[name],
            expected[name],
        )
