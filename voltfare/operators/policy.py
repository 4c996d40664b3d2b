"""The pricing policy: a Q-value and an action count for each utilization bin and tariff."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import ALLOWED_TARIFFS, PRIOR_Q, TARIFFS, UTIL_BIN_EDGES, UTIL_BINS
from voltfare.functions.numeric import DECIMALS, stable_round
from voltfare.sources import schemas

Cell = tuple[str, int]

CELL_SCHEMA = schemas.struct(
    util_bin=schemas.STRING, tariff=schemas.INT, q=schemas.DOUBLE, n=schemas.LONG
)


@dataclass(frozen=True)
class Policy:
    """A policy's 35-cell Q-table, the only state carried between episodes."""

    q: Mapping[Cell, float]
    n: Mapping[Cell, int]

    @classmethod
    def from_cells(cls, cells: Iterable[Mapping[str, Any]]) -> Self:
        """Build a policy from rows with the columns of :data:`CELL_SCHEMA`."""
        cells_by_key = {(cell["util_bin"], cell["tariff"]): cell for cell in cells}
        return cls(
            q={key: cell["q"] for key, cell in cells_by_key.items()},
            n={key: cell["n"] for key, cell in cells_by_key.items()},
        )

    def cells(self) -> list[dict[str, Any]]:
        """Return the policy as rows with the columns of :data:`CELL_SCHEMA`."""
        return [
            {
                "util_bin": bin_name,
                "tariff": tariff,
                "q": q,
                "n": self.n[bin_name, tariff],
            }
            for (bin_name, tariff), q in self.q.items()
        ]

    def best_tariffs(self) -> dict[str, int]:
        """Return the allowed tariff with the highest Q-value per bin; ties go to the lowest."""
        return {
            bin_name: min(
                (-round(self.q[bin_name, tariff], DECIMALS), tariff)
                for tariff in allowed
            )[1]
            for bin_name, allowed in ALLOWED_TARIFFS.items()
        }


PRIOR_POLICY = Policy.from_cells(
    {"util_bin": bin_name, "tariff": tariff, "q": q, "n": 0}
    for bin_name, q_values in PRIOR_Q.items()
    for tariff, q in zip(TARIFFS, q_values, strict=True)
)


def util_bin(util: Column) -> Column:
    """Return the utilization bin of ``util``; values on an edge fall in the upper bin."""
    lower_bins = (
        F.when(util < edge, bin_name)
        for bin_name, edge in zip(UTIL_BINS, UTIL_BIN_EDGES)
    )
    return F.coalesce(*lower_bins, F.lit(UTIL_BINS[-1]))


def allowed_tariffs() -> Column:
    """Return the array of tariffs allowed for a row's ``util_bin``."""
    branches = (
        f"WHEN '{bin_name}' THEN array{allowed}"
        for bin_name, allowed in ALLOWED_TARIFFS.items()
    )
    return F.expr(f"CASE util_bin {' '.join(branches)} END")


def with_prior_cells(df: DataFrame) -> DataFrame:
    """Expand each row to the 35 Q-table cells, adding ``util_bin``, ``tariff`` and ``prior``."""
    cells_sql = ", ".join(
        f"('{bin_name}', {tariff}, {q}D)"
        for (bin_name, tariff), q in PRIOR_POLICY.q.items()
    )
    return df.selectExpr(
        "*", f"inline(array({cells_sql})) AS (util_bin, tariff, prior)"
    )


def greedy_tariffs(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :meth:`Policy.best_tariffs` for a DataFrame of policies keyed by ``by``."""
    allowed_cells = cells.filter(F.array_contains(allowed_tariffs(), F.col("tariff")))
    cell = F.struct(F.col("tariff").alias("best_tariff"), "q", "n")
    best_cell = F.min_by(cell, F.struct(-stable_round("q"), "tariff")).alias("best")
    return (
        allowed_cells.groupBy(*by, "util_bin")
        .agg(best_cell)
        .select(*by, "util_bin", "best.*")
    )
