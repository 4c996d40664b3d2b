"""Incident grouping must match a slot-by-slot reference implementation on synthetic readings."""

import random
from datetime import datetime, timedelta
from itertools import groupby, product

import pytest

from tests.support import collect_rows
from voltfare.operators import incidents
from voltfare.plans import congestion
from voltfare.runtime import create_small_df
from voltfare.sources.folder import Folder
from voltfare.streaming.alerts import SPELLS

# Daylight saving time starts during this night in the test session's time zone.
START = datetime(2025, 3, 8, 22)
SLOT_DURATION = timedelta(minutes=5)


def make_congestion_interval(grid_id, first_slot, slots):
    times = {
        "spell_start": START + first_slot * SLOT_DURATION,
        "spell_end": START + (first_slot + slots) * SLOT_DURATION,
    }
    return {"grid_id": grid_id, "slots": slots, "mean_util": 0.9, **times}


def reference_incidents(congestion_flags, hold_minutes, cooldown_minutes):
    """Scan the readings sequentially and return ``[start, end, slots, paged_at]`` per incident."""
    result, streak = [], 0
    for slot_idx, is_congested in enumerate(congestion_flags):
        now = START + slot_idx * SLOT_DURATION
        streak = streak + 1 if is_congested else 0
        if not is_congested:
            continue
        if not result or now - result[-1][1] > timedelta(minutes=cooldown_minutes):
            result.append([now, now, 0, None])
        incident = result[-1]
        incident[1:3] = now + SLOT_DURATION, incident[2] + 1
        if incident[3] is None and 5 * streak >= hold_minutes:
            incident[3] = (
                now - (streak - 1) * SLOT_DURATION + timedelta(minutes=hold_minutes)
            )
    return result


def test_incidents_match_reference_for_every_alert_rule(spark, scattered):
    rng = random.Random(5)
    holds = [0, 12, 15]
    cooldowns = [0, 9, 10, 60]
    flags_by_district = [
        [rng.random() < probability for _ in range(400)]
        for probability in (0.05, 0.5, 0.9, 1)
    ]
    runs = (
        (grid_id, list(slot_indices))
        for grid_id, flags in enumerate(flags_by_district)
        for is_congested, slot_indices in groupby(range(len(flags)), flags.__getitem__)
        if is_congested
    )
    intervals_df = create_small_df(
        spark,
        (make_congestion_interval(n, run[0], len(run)) for n, run in runs),
        SPELLS,
    )
    key_columns = [*incidents.RULE_KEY, "grid_id", "incident_start"]
    incidents_df = incidents.group_spells_into_incidents(
        intervals_df.repartition(5), holds, cooldowns
    )
    rows = collect_rows(
        incidents_df.select(*key_columns, "incident_end", "slots", "paged_at"),
        *key_columns
    )
    assert [list(row.values()) for row in rows] == [
        [hold, cooldown, grid_id, *incident]
        for hold, cooldown in product(holds, cooldowns)
        for grid_id, flags in enumerate(flags_by_district)
        for incident in reference_incidents(flags, hold, cooldown)
    ]


def test_closed_interval_and_open_alert_merge_into_one_incident(
    spark, tmp_path, out_dir
):
    alerts_folder = Folder(spark, out_dir)
    alerts_folder.write_partition(
        "closed_spells",
        create_small_df(spark, [make_congestion_interval(1, 0, 2)], SPELLS),
        "batch",
        0,
    )
    alerts_folder.write(
        "congestion_alerts",
        create_small_df(
            spark,
            [make_congestion_interval(1, 8, 3), make_congestion_interval(2, 8, 2)],
            SPELLS,
        ),
    )
    incidents_df = congestion.congestion_incidents(
        spark, str(tmp_path), alerts_dir=out_dir
    )
    assert [
        (r["spells"], r["paged_at"], r["cleared_at"])
        for r in collect_rows(incidents_df, "grid_id")
    ] == [
        (2, START + 11 * SLOT_DURATION, START + 17 * SLOT_DURATION),
        (1, None, None),
    ]


@pytest.mark.parametrize(("holds", "calms"), [([], [0]), ([0], [-5])])
def test_rejects_invalid_alert_rules(spark, holds, calms):
    with pytest.raises(ValueError, match="hold"):
        incidents.group_spells_into_incidents(
            create_small_df(spark, [], SPELLS), holds, calms
        )
