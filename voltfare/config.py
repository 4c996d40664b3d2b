"""Business assumptions, tariff options and model hyperparameters."""

from dataclasses import dataclass

# Tariffs per kWh that the pricing policy can choose from.
TARIFFS = (8, 10, 12, 15, 18, 21, 24)

# Utilization bins in ascending order, and the lower bound of each bin after the first.
UTIL_BINS = ("very_low", "low", "medium", "high", "very_high")
UTIL_BIN_EDGES = (0.2, 0.4, 0.6, 0.8)

# Allowed tariffs per bin: no surcharges at low utilization and no discounts at high utilization.
ALLOWED_TARIFFS = {
    "very_low": (8, 10, 12, 15),
    "low": (8, 10, 12, 15),
    "medium": TARIFFS,
    "high": (15, 18, 21, 24),
    "very_high": (15, 18, 21, 24),
}

# Initial Q-values for a new policy, in the order of TARIFFS.
PRIOR_Q = {
    "very_low": (0.3, 0.4, 0.5, 0.3, 0.1, 0.0, 0.0),
    "low": (0.2, 0.3, 0.4, 0.4, 0.2, 0.1, 0.0),
    "medium": (0.0, 0.1, 0.2, 0.5, 0.2, 0.1, 0.0),
    "high": (0.0, 0.0, 0.1, 0.2, 0.5, 0.4, 0.3),
    "very_high": (0.0, 0.0, 0.0, 0.1, 0.3, 0.5, 0.6),
}


@dataclass(frozen=True)
class Assumptions:
    """Business assumptions about the charging network and its customers.

    Attributes:
        base_tariff: Flat price per kWh, used as the baseline for dynamic prices.
        max_session_hours: Maximum plausible session duration.
        max_session_kwh: Maximum plausible energy per session.
        session_kwh: Energy of a typical session.
        session_hours: Duration of a typical session.
        session_revenue: Revenue of a typical session at the flat tariff.
        charger_kw: Power of a typical public charger.
        surge_above: Utilization above which a district is congested.
        discount_below: Utilization below which a district is underused.
        rolling_rows: Rolling volume window size, in readings; 36 five-minute slots is three hours.
        elasticity: Percent change in demand per percent change in price.
        minutes_per_queue_unit: Wait time per unit of excess demand.
        episodes: Number of consecutive episodes that a pricing run splits the panel into.
        history_kept: Number of episodes whose metrics are retained in the saved state.
    """

    base_tariff: float = 15.0
    max_session_hours: float = 24.0
    max_session_kwh: float = 100.0
    session_kwh: float = 9.0
    session_hours: float = 5.92
    session_revenue: float = 134.14
    charger_kw: float = 7.0
    surge_above: float = 0.8
    discount_below: float = 0.3
    rolling_rows: int = 36
    elasticity: float = -0.3
    minutes_per_queue_unit: float = 5.0
    episodes: int = 15
    history_kept: int = 50


@dataclass(frozen=True)
class BanditConfig:
    """Hyperparameters of the epsilon-greedy pricing policy.

    Attributes:
        exploration_rate: Probability of choosing a random allowed tariff (epsilon).
        learning_rate: Step size of the Q-value update toward the observed reward.
        seed: Random seed that determines which decisions explore and which tariffs they choose.
    """

    exploration_rate: float = 0.15
    learning_rate: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.exploration_rate <= 1 and 0 <= self.learning_rate <= 1):
            raise ValueError(
                "exploration_rate and learning_rate must lie between 0 and 1"
            )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of a gradient-boosted tree regressor.

    Attributes:
        trees: Number of trees in the ensemble.
        depth: Maximum tree depth.
        learning_rate: Weight of each tree after the first, which has weight 1.
        row_share: Fraction of training rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
        seed: Random seed for the holdout split, row sampling and feature sampling.
        levels: Maximum number of bins per feature when finding splits.
        task_rows: Training rows per task. Rows are sampled per task, so changing this affects
            the sample like changing the seed; cluster size has no effect.
        features: Feature columns that override the model's defaults.
    """

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    levels: int = 128
    task_rows: int = 131_072
    features: tuple[str, ...] = ()


DEFAULT_ASSUMPTIONS = Assumptions()
EXPLORING_BANDIT = BanditConfig()
GREEDY_BANDIT = BanditConfig(exploration_rate=0.0)
DEMAND_BOOSTING = BoostingConfig()
REVENUE_BOOSTING = BoostingConfig(trees=200, depth=5)
FORECAST_BOOSTING = BoostingConfig(trees=30, depth=4, learning_rate=0.1)
