"""Group congestion spells into incidents for paging.

Utilization that flaps around the threshold creates a new spell every few minutes. A paging rule
debounces both the start and the end: an incident pages only once one of its spells has lasted
``hold_minutes``, and it stays open across gaps of up to ``calm_minutes``.

Incidents are session windows over spells, so readings are not rescanned, and spells from live
alerts work the same way as those from stored history.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns

RULE_KEY = ("hold_minutes", "calm_minutes")
SLOT_MINUTES = 5


def group_spells_into_incidents(
    spells: DataFrame, hold_minutes: Iterable[int], calm_minutes: Iterable[int]
) -> DataFrame:
    """Return each district's incidents for every combination of hold time and calm time.

    Args:
        spells: ``grid_id``, ``spell_start``, ``spell_end``, ``slots`` and ``mean_util``, one row
            per spell. Spells with a null start are dropped.
        hold_minutes: Hold times to evaluate; with 0, every incident pages as soon as it starts.
        calm_minutes: Calm times to evaluate; with 0, every spell is a separate incident.

    Returns:
        The :data:`RULE_KEY` columns, ``grid_id``, ``incident_start`` and ``incident_end``; the
        number of ``spells``, their congested ``slots`` and ``mean_util``; and ``paged_at`` and
        ``cleared_at``, which are null if no spell lasted long enough.
    """
    rules = sorted(set(product(hold_minutes, calm_minutes)))
    if not rules or min(map(min, rules)) < 0:
        raise ValueError(
            "give at least one hold and one calm time, and no negative ones"
        )
    rule_structs = (
        F.struct(*alias_columns(**dict(zip(RULE_KEY, map(F.lit, rule)))))
        for rule in rules
    )
    spell_rules_df = spells.select(
        "grid_id",
        "spell_start",
        "spell_end",
        "slots",
        "mean_util",
        F.inline(F.array(*rule_structs)),
    )

    spell_minutes = F.col("slots") * SLOT_MINUTES
    session = F.session_window(
        "spell_start", _minutes_interval(spell_minutes + F.col("calm_minutes"))
    )
    metrics = alias_columns(
        incident_start=F.min("spell_start"),
        incident_end=F.max("spell_end"),
        spells=F.count("*"),
        slots=F.sum("slots"),
        mean_util=F.sum(F.col("slots") * F.col("mean_util")) / F.sum("slots"),
        held_from=F.min(
            F.when(spell_minutes >= F.col("hold_minutes"), F.col("spell_start"))
        ),
    )
    cleared_at = F.col("incident_end") + _minutes_interval(F.col("calm_minutes"))
    paging_times = {
        "paged_at": F.col("held_from") + _minutes_interval(F.col("hold_minutes")),
        "cleared_at": F.when(F.isnotnull("held_from"), cleared_at),
    }
    incidents_df = spell_rules_df.groupBy(*RULE_KEY, "grid_id", session).agg(*metrics)
    return incidents_df.withColumns(paging_times).drop("session_window", "held_from")


def score_rules(incidents: DataFrame) -> DataFrame:
    """Compute each rule's page count, congestion coverage and time to page.

    ``caught_share`` is the share of congested slots that belong to an incident that paged. For a
    rule with no pages, ``mean_minutes_to_page`` and ``paged_hours`` are null.
    """
    is_paged = F.isnotnull("paged_at")

    def minutes_between(start: str, end: str) -> Column:
        return (F.col(end) - F.col(start)).cast("bigint") / 60

    metrics = alias_columns(
        spells=F.sum("spells"),
        incidents=F.count("*"),
        pages=F.count_if(is_paged),
        caught_share=F.sum(F.when(is_paged, F.col("slots")).otherwise(0))
        / F.sum("slots"),
        mean_minutes_to_page=F.avg(minutes_between("incident_start", "paged_at")),
        paged_hours=F.sum(minutes_between("paged_at", "cleared_at")) / 60,
    )
    return incidents.groupBy(*RULE_KEY).agg(*metrics)


def _minutes_interval(minutes: Column) -> Column:
    return F.make_interval(mins=minutes.cast("int"))
