"""Q-value updates from rewards, and backtesting of a pricing policy that learns online.

Each reward updates its Q-table cell by ``q += rate * (reward - q)``, so order matters. However, a
sequence of ``n`` rewards has an exact closed form that Spark can aggregate in parallel::

    q_after = q_before * (1 - rate)^n + pull
    pull    = sum of rate * reward * (1 - rate)^(number of later rewards)

An episode also depends on the previous one, but only through the best tariff in each bin. The
first pass therefore computes ``n`` and ``pull`` for every episode and cell under both cases: the
cell's tariff is the best in its bin, or it is not. The driver then updates the policy sequentially
from a few dozen values per episode, and a second pass prices all rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, TARIFFS, Assumptions, BanditConfig
from voltfare.functions.columns import alias_columns
from voltfare.operators import tariffs
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.ordering import PART, PLACE, sort_into_partitions, sum_before
from voltfare.operators.policy import (
    PRIOR_POLICY,
    Policy,
    allowed_tariffs,
    with_prior_cells,
)
from voltfare.runtime import repartition_for_rows, create_small_df

CELL_KEY = ("util_bin", "tariff")

# Target number of decisions, across all scenarios, whose rewards are sorted as one chunk.
DECISIONS_PER_CHUNK = 100_000


def _aggregate_q_updates(
    rewards: DataFrame, keys: Sequence[str], learning_rate: Column
) -> DataFrame:
    """Compute ``n`` and ``pull`` per key; ``later`` counts subsequent rewards in the partition."""

    def decayed_sum(value: Column) -> Column:
        return F.sum(value * F.pow(1 - learning_rate, "later"))

    partial_updates = rewards.groupBy(PART, *keys).agg(
        *alias_columns(
            n=F.count("*"), pull=decayed_sum(learning_rate * F.col("reward"))
        )
    )
    later_count = sum_before("n", Window.partitionBy(*keys).orderBy(F.desc(PART)))
    with_offsets = partial_updates.withColumn("later", later_count)
    return with_offsets.groupBy(*keys).agg(
        *alias_columns(n=F.sum("n"), pull=decayed_sum(F.col("pull")))
    )


def learn_from_priors(
    rewards: DataFrame, by: Sequence[str], order: Sequence[str], learning_rate: float
) -> DataFrame:
    """Return a 35-cell Q-table per ``by`` group, applying its rewards to the priors in ``order``.

    ``rewards`` has ``util_bin``, ``tariff`` and ``reward``. Rows that match no cell are ignored.
    """
    keys = [*by, *CELL_KEY]
    rate = F.lit(learning_rate)
    sorted_df = sort_into_partitions(
        rewards.select(*keys, *order, "reward"), [*by, *order]
    )
    desc_window = Window.partitionBy(PART, *keys).orderBy(F.desc(PLACE))
    ranked = sorted_df.withColumn("later", F.row_number().over(desc_window) - 1)
    cells = with_prior_cells(sorted_df.select(*by).distinct())
    updates = cells.join(_aggregate_q_updates(ranked, keys, rate), keys, "left").fillna(
        0, ["n", "pull"]
    )
    q = F.col("prior") * F.pow(1 - rate, "n") + F.col("pull")
    return updates.select(*keys, q.alias("q"), "n")


class Scenario(NamedTuple):
    """Settings for one independent backtest run."""

    bandit: BanditConfig
    elasticity: float


class BacktestStep(NamedTuple):
    """The policy of one scenario before and after one episode."""

    scenario: int
    episode: int
    before: Policy
    after: Policy


def _expand_by_scenario(rows: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Replicate the rows for each scenario, adding its settings and exploration draws."""
    settings_sql = ", ".join(
        f"({index}, {bandit.exploration_rate}D, {bandit.learning_rate}D, {bandit.seed}L, {elasticity}D)"
        for index, (bandit, elasticity) in enumerate(scenarios)
    )
    column_names = "scenario, exploration_rate, learning_rate, seed, elasticity"
    expanded = rows.selectExpr(
        "*", f"inline(array({settings_sql})) AS ({column_names})"
    )
    return tariffs.add_exploration(expanded, F.col("exploration_rate"), F.col("seed"))


def _repartition_into_chunks(sorted_df: DataFrame, num_scenarios: int) -> DataFrame:
    """Split sorted partitions into small chunks and repartition ahead of scenario expansion."""
    chunk_id = F.expr(f"{PLACE} DIV {DECISIONS_PER_CHUNK // max(num_scenarios, 1) + 1}")
    chunked = sorted_df.withColumn(PART, chunk_id)
    return repartition_for_rows(chunked, sorted_df.count() * num_scenarios, PART)


def _with_outcome(rows: DataFrame, best_tariff: str, assume: Assumptions) -> DataFrame:
    priced = tariffs.add_revenue(
        tariffs.add_bandit_tariff(rows, F.col(best_tariff)), assume
    )
    return tariffs.add_outcome(priced, assume, F.col("elasticity"))


def _candidate_updates(rows: DataFrame, assume: Assumptions) -> DataFrame:
    """Compute the Q-value update per episode and cell for both values of ``is_best``.

    A cell is always updated by the rows that explore its tariff. If that tariff is the best in
    its bin, the cell is also updated by the bin's greedy (non-exploring) rows.
    """
    bin_keys = ["scenario", "episode", "util_bin"]
    desc_window = Window.partitionBy(PART, *bin_keys).orderBy(F.desc(PLACE))
    later_rows = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    explored_tariff = F.col("tried_tariff")
    is_exploring = F.col("explored") == 1
    with_counts = rows.withColumns(
        {
            "later_greedy": F.count_if(~is_exploring).over(later_rows),
            **{
                f"later_{t}": F.count_if(explored_tariff == t).over(later_rows)
                for t in TARIFFS
            },
        }
    )

    is_best_values = F.when(is_exploring, F.lit([True, False])).otherwise(F.lit([True]))
    candidate_tariffs = F.when(is_exploring, F.array(explored_tariff)).otherwise(
        allowed_tariffs()
    )
    later_explored = F.coalesce(
        *(F.when(F.col("tariff") == t, F.col(f"later_{t}")) for t in TARIFFS)
    )
    later_count = later_explored + F.when(
        F.col("is_best"), F.col("later_greedy")
    ).otherwise(0)
    rewards = (
        with_counts.withColumn("is_best", F.explode(is_best_values))
        .withColumn("tariff", F.explode(candidate_tariffs))
        .withColumn("later", later_count)
        .transform(_with_outcome, "tariff", assume)
    )
    keys = [*bin_keys, "tariff", "is_best", "learning_rate"]
    return _aggregate_q_updates(rewards, keys, F.col("learning_rate"))


def _apply_episode_updates(policy: Policy, candidate_updates: Iterable[Row]) -> Policy:
    """Apply the episode's candidate updates that match the policy's greedy choices."""
    best = policy.best_tariffs()
    q = dict(policy.q)
    n = dict(policy.n)
    for update in candidate_updates:
        if update.is_best == (update.tariff == best[update.util_bin]):
            cell = (update.util_bin, update.tariff)
            q[cell] = q[cell] * (1 - update.learning_rate) ** update.n + update.pull
            n[cell] += update.n
    return Policy(q, n)


@dataclass(frozen=True)
class BacktestResult:
    """The policy history of every scenario, covering the episodes that have decisions."""

    rows: DataFrame
    steps: Sequence[BacktestStep]
    assume: Assumptions

    def q_tables(self) -> DataFrame:
        """Return 35 cells per step, with ``chosen``, ``q_before``, ``n_before``, ``q``, ``n``."""
        cells = []
        for scenario, episode, before, after in self.steps:
            chosen = before.best_tariffs().items()
            for cell in after.cells():
                key = (cell["util_bin"], cell["tariff"])
                step = {
                    "scenario": scenario,
                    "episode": episode,
                    "chosen": int(key in chosen),
                }
                cells.append(
                    {
                        **step,
                        **cell,
                        "q_before": before.q[key],
                        "n_before": before.n[key],
                    }
                )
        return create_small_df(
            self.rows.sparkSession,
            cells,
            "scenario int, episode int, util_bin string, tariff int, chosen int, "
            "q_before double, n_before bigint, q double, n bigint",
        )

    def decisions(self) -> DataFrame:
        """Return each signal row per scenario, with its tariffs, revenue and reward."""
        keys = ["scenario", "episode", "util_bin"]
        chosen = (
            self.q_tables()
            .filter("chosen = 1")
            .selectExpr(*keys, "tariff AS best_tariff")
        )
        return _with_outcome(
            self.rows.join(F.broadcast(chosen), keys), "best_tariff", self.assume
        )

    def decisions_with_q(self) -> DataFrame:
        """Return :meth:`decisions` with the chosen cell's pre-episode ``q_before``/``n_before``."""
        keys = ["scenario", "episode", "util_bin"]
        tariff = F.col("tariff").cast("double").alias("bandit_tariff_kwh")
        q_values = self.q_tables().select(*keys, tariff, "q_before", "n_before")
        return self.decisions().join(
            F.broadcast(q_values), [*keys, "bandit_tariff_kwh"]
        )


def run_backtest(
    signal: DataFrame,
    scenarios: Sequence[Scenario],
    initial_policy: Policy = PRIOR_POLICY,
    hourly_revenue: DataFrame | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> BacktestResult:
    """Price the signal by episode, updating the policy after each in district and hour order.

    The signal is read once, regardless of the number of episodes and scenarios. At most 46 rows
    per scenario and episode are collected to the driver: two for each allowed cell.

    Args:
        signal: The demand signal for all episodes.
        scenarios: The scenarios to run; the ``scenario`` result column holds their index.
        initial_policy: The policy before the first episode.
        hourly_revenue: Optional session revenue per hour of day for the rule-based tariff.
        assume: Business assumptions.
    """
    sorted_df = sort_into_partitions(signal, DECISION_KEY)

    def build_scenario_rows(decisions: DataFrame) -> DataFrame:
        classified = tariffs.classify(decisions, assume)
        return _expand_by_scenario(
            tariffs.add_rule_tariff(classified, hourly_revenue, assume), scenarios
        )

    scenario_df = build_scenario_rows(
        _repartition_into_chunks(sorted_df, len(scenarios))
    )
    updates = defaultdict(list)
    for update in _candidate_updates(scenario_df, assume).collect():
        updates[update.scenario, update.episode].append(update)

    policies = [initial_policy] * len(scenarios)
    steps = []
    for scenario, episode in sorted(updates):
        updated_policy = _apply_episode_updates(
            policies[scenario], updates[scenario, episode]
        )
        steps.append(
            BacktestStep(scenario, episode, policies[scenario], updated_policy)
        )
        policies[scenario] = updated_policy
    return BacktestResult(build_scenario_rows(sorted_df), steps, assume)
