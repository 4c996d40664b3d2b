"""Synthetic input tables for a small charging network, covering edge cases and malformed rows.

The dates span the spring daylight saving transition in the test session's time zone.
"""

import json
import random
from datetime import datetime, timedelta
from math import nan

from voltfare.config import TARIFFS, UTIL_BINS
from voltfare.sources.schemas import HEADLINE_METRICS, MEASURES, TIME_PARTS

START = datetime(2025, 3, 7, 22)
NUM_SLOTS = 1300
FREE_TEXT = (
    'say "when", please',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "  padded  ",
    "später 充电 ⚡",
    "#hash",
    '"',
    '""',
    "",
    None,
)


def format_export_time(timestamp: datetime) -> str:
    return timestamp.strftime("%a, %d %b %Y %H:%M:%S GMT")


def session(
    start: datetime = START, charging: float = 1, stay: float = 2, **columns
) -> dict:
    """Build a raw session row, valid by default. ``charging`` and ``stay`` are in hours."""
    return {
        "session_id": "s",
        "station_id": "A",
        "site_id": "north",
        "connection_time": format_export_time(start),
        "done_charging_time": format_export_time(start + timedelta(hours=charging)),
        "disconnect_time": format_export_time(start + timedelta(hours=stay)),
        "kwh_delivered": 10.0,
        "received_at": datetime(start.year, start.month, start.day, 2)
        + timedelta(days=1),
        **columns,
    }


def make_time_slot(number: int, timestamp: datetime | None = None) -> dict:
    """Build a ``time_slots`` row. By default, slots are five minutes apart."""
    timestamp = timestamp or START + timedelta(minutes=5 * (number - 1))
    return {
        "timestamp_idx": number,
        **{part: getattr(timestamp, part) for part in TIME_PARTS},
    }


def _make_sessions(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(500):
        row = session(
            START + timedelta(seconds=rng.randrange(14 * 86400)),
            charging=rng.choice([0, 0.05, 0.5, 1, 1, 2, -1]),
            stay=rng.choice([0, 0.1, 2, 2, 7.3, 24, 25, rng.uniform(2, 20)]),
            session_id=rng.choice([f"s{i}", f"s{i}", f"s{i % 9}", None]),
            station_id=rng.choice(["hub", "hub", "HUB", "hub ", "é", "", None]),
            site_id=rng.choice(["north", "south", None]),
            kwh_delivered=rng.choice(
                [rng.uniform(0, 70)] * 8 + [0.0, -3.0, 100.0, 9e3, nan, None]
            ),
            user_id=rng.choice(["u1", "", None]),
            kwh_requested=rng.choice([12.5, nan, None]),
            requested_departure=rng.choice(FREE_TEXT),
            timezone=rng.choice(["UTC", "utc", "UTC ", None]),
            cluster_id=rng.choice(["1", "2"]),
        )
        row["received_at"] += timedelta(days=rng.choice([0, 0, 0, 1, 12]))
        if rng.random() < 0.1:
            field = rng.choice(
                ["connection_time", "disconnect_time", "done_charging_time"]
            )
            row[field] = rng.choice(
                [None, "pending", row[field].upper(), f" {row[field]}"]
            )
        rows.append(row)
    dst_gap_session = session(datetime(2025, 3, 9, 2, 30), session_id="skipped hour")
    return [*rows, *rows[:30], *[dst_gap_session] * 200]


def _time_slots() -> list[dict]:
    rows = [
        make_time_slot(slot_idx)
        for slot_idx in range(1, NUM_SLOTS + 1)
        if slot_idx != 77
    ]
    rows[200]["timestamp_idx"], rows[900]["timestamp_idx"] = 902, 202
    rows[300] |= {"month": 2, "day": 30}
    rows[301] |= {"second": 60}
    return rows


def _matrix(rng: random.Random, measure: str) -> list[dict]:
    """Build four sheets: dense, sparse, extending past the last time slot, and without headers."""
    slots_by_sheet = {
        1: range(1, NUM_SLOTS + 1),
        2: range(3, NUM_SLOTS, 23),
        3: range(NUM_SLOTS - 100, NUM_SLOTS + 700),
        4: range(1, 9),
    }
    max_level = {"occupancy": 12, "price": 1.5, "duration": 4, "volume": 30}[measure]
    rows = []
    for sheet_id, slot_indices in slots_by_sheet.items():
        for slot_idx in slot_indices:
            level = random.Random(slot_idx // 12).random() * max_level
            cells = [
                (
                    rng.choice([nan, None, -1.0 if measure == "occupancy" else 0.0])
                    if rng.random() < 0.05
                    else round(
                        level * rng.uniform(0.8, 1.2),
                        0 if measure == "occupancy" else 1,
                    )
                )
                for _ in range(5)
            ]
            if measure == "volume" and 500 < slot_idx < 560:
                cells[0] = None
            delay_hours = rng.choice([1] * 20 + [2, 60])
            row = {
                "sheet_id": sheet_id,
                "timestamp_idx": slot_idx,
                "cells": rng.choice([cells] * 40 + [cells[:1], [], None]),
                "received_at": START + timedelta(hours=slot_idx // 12 + delay_hours),
            }
            if rng.random() > 0.04:
                rows.append(row)
    rng.shuffle(rows)
    return rows


def _make_district(grid_id: int, charger_count: int | None, **columns) -> dict:
    defaults = {
        "fast_count": 1,
        "slow_count": 2,
        "area": 2.5,
        "cbd": 0,
        "dynamic_pricing": 0,
    }
    return {"grid_id": grid_id, "charger_count": charger_count, **defaults, **columns}


def _make_plans(rng: random.Random) -> list[dict]:
    rows = [
        {
            "grid_id": rng.choice([-5, 10, 11, 12, 20, 21, 2**40, 999]),
            "plan_name": rng.choice(["night", "Night", "trial"]),
            "hour": rng.choice([*range(24), 24, None]),
            "tariff_kwh": rng.choice([*TARIFFS, 15.5, 0, 150, 1e12, -8, nan, None]),
            "submitted_at": START + timedelta(days=rng.randrange(3)),
        }
        for _ in range(900)
    ]
    return rows + rows[:40]


def _make_exports() -> list[dict]:
    request = {
        "WhPerMile": 300,
        "kWhRequested": "lots",
        "requestedDeparture": 'at "noon"\n',
    }
    items = [
        {
            "sessionID": "a",
            "kWhDelivered": 7.5,
            "userInputs": [request, {"WhPerMile": 1}],
        },
        {
            "sessionid": "wrong case",
            "kWhDelivered": "7.5",
            "userInputs": None,
            "extra": [1],
        },
        {"sessionID": "é", "connectionTime": "soon", "userInputs": []},
        {
            "sessionID": 7,
            "kWhDelivered": "",
            "userInputs": [3, request],
            "siteID": "after",
        },
        {"kWhDelivered": "NaN", "userInputs": "none", "siteID": "after"},
        None,
        5,
    ]
    valid_json = json.dumps({"_meta": {}, "_items": items})
    bodies = [
        valid_json,
        valid_json,
        json.dumps({"_items": items}, indent=2, ensure_ascii=False),
        valid_json[:-30],
        f"{valid_json} and more",
        valid_json.replace('"', "'"),
        '{"_items": []}',
        "{}",
        "",
        None,
    ]
    return [
        {"export_id": export_id, "body": body} for export_id, body in enumerate(bodies)
    ]


def _make_logger_files() -> list[dict]:
    contents = [
        "slot,7,8\n1,0.5,2\n1,0.5,2\n\n2,,err\nrestart\n3,4\n4,1,2,3\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}index, 7 ,7\r\n 5 , 1.5 ,NaN\r\n\r\n6,-1e2,inf\r\n7.5,1,1",
        ",9\n-1,.5",
        "slot,7,total\n1,2,3\n",
        "slot,7,\n1,2,3\n",
        "slot,7,8",
        "slot\n1\n",
        "",
    ]
    return [
        {"file_id": n, "measure": "volume", "content": c}
        for n, c in enumerate(contents)
    ]


def _make_runs(rng: random.Random) -> list[dict]:
    q_values = {
        b: {str(t): rng.uniform(-1, 1) for t in (*TARIFFS, 30)} for b in UTIL_BINS
    }
    q_values["low"] |= {"8": 2.0, "10": 2.0 + 1e-12, "12": None, "24": 9.0}
    q_values["note"] = "not a bin"
    del q_values["high"]
    memory = {
        "q_values": q_values,
        "action_counts": {"medium": {"15": 4}},
        "revenue_model_metrics": {"RMSE": 70, "R2": 0.5},
        "revenue_by_hour": {"10": 150.0, "9": 150.0, "3": 90.5, "4": None},
    }
    episode_history = [
        {"episode": n // 2, "timestamp": "2025-03-09T02:30:00.250000"}
        | {name: round(rng.uniform(-5, 20), 3) for name in HEADLINE_METRICS[1:]}
        for n in range(45)
    ]
    demand_json = json.dumps({"memory": {"last_metrics": {"RMSE": 0.02, "R2": 0.9}}})
    pricing_json = json.dumps({"episode_count": 30, "memory": memory}, indent=1)
    monitor_json = json.dumps({"memory": {"episode_history": episode_history}})
    states = [
        (0, demand_json, '{"episode_count": 7}', "{}"),
        (0, None, pricing_json, monitor_json),
        (1, demand_json, pricing_json[:-1], monitor_json),
        (2, "{", pricing_json, monitor_json[:500]),
        (3, None, None, None),
    ]
    return [
        {"run_id": run_id, "saved_at": START + timedelta(days=day_offset)}
        | {"demand_state": demand, "pricing_state": pricing, "monitor_state": monitor}
        for run_id, (day_offset, demand, pricing, monitor) in enumerate(states)
    ]


def make_input_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(1)
    headers = {
        12: (1, 1),
        -5: (1, 2),
        11: (1, 3),
        10: (1, 5),
        20: (2, 1),
        21: (2, 2),
        22: (2, 9),
    }
    headers |= {2**40: (3, 1), 31: (3, 2), 50: (5, 1)}
    return {
        "charging_sessions": _make_sessions(rng),
        **{f"{measure}_matrix": _matrix(rng, measure) for measure in MEASURES},
        "matrix_headers": [
            {"grid_id": grid_id, "sheet_id": sheet_id, "cell_no": cell_no}
            for grid_id, (sheet_id, cell_no) in headers.items()
        ],
        "time_slots": _time_slots(),
        "districts": [
            _make_district(12, 10, cbd=1),
            _make_district(-5, 20, dynamic_pricing=1, area=5.0),
            _make_district(11, 8, cbd=None, area=nan, lon=nan),
            _make_district(10, 5, area=1.25),
            _make_district(20, 0, area=-0.0),
            _make_district(21, None),
            _make_district(2**40, 10),
            _make_district(99, 3),
        ],
        "tariff_plans": _make_plans(rng),
        "session_exports": _make_exports(),
        "matrix_files": _make_logger_files(),
        "saved_runs": _make_runs(rng),
    }
