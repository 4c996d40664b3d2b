"""Tests for file import, file export and the CLI. All file contents are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_network import session
from tests.support import collect_column, collect_rows, write_tables
from voltfare import cli
from voltfare.config import Assumptions
from voltfare.plans import conversion, exchange, pricing
from voltfare.runtime import create_small_df
from voltfare.sources import csv_tables, raw_files, schemas
from voltfare.sources.folder import MissingColumnsError

NOTES_SCHEMA = schemas.struct(text=schemas.STRING, id=schemas.INT)


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def make_exported_session():
    headers = {column: header for header, column in raw_files.SESSION_HEADERS.items()}
    fields = session(user_id_1="u1").items()
    return {headers[column]: value for column, value in fields if column in headers}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\r\n,\"\\#'aé⚡", max_size=6), min_size=100, max_size=200))
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, texts):
    df = create_small_df(
        spark, ({"text": text, "id": n} for n, text in enumerate(texts)), NOTES_SCHEMA
    )
    path = csv_tables.write_csv(df, str(tmp_path_factory.mktemp("csv")), "notes")
    actual = collect_column(
        csv_tables.read_csv(spark, path, NOTES_SCHEMA), "text", "id"
    )
    assert actual == [text or None for text in texts]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.csv": "other,id\r\nx,7\r\n"})
    assert collect_rows(csv_tables.read_csv(spark, folder, NOTES_SCHEMA, ["id"])) == [
        {"text": None, "id": 7}
    ]
    with pytest.raises(MissingColumnsError, match="text"):
        csv_tables.read_csv(spark, folder, NOTES_SCHEMA)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_read_sessions_maps_export_headers_to_schema(spark, tmp_path, file_format):
    path = str(tmp_path / "export")
    spark.createDataFrame([make_exported_session()]).write.save(
        path, file_format, header=True
    )
    (row,) = collect_rows(raw_files.read_sessions(spark, path, file_format))
    assert isinstance(row["received_at"], datetime)
    expected = session(user_id_1="u1", received_at=row["received_at"])
    assert row == dict.fromkeys(schemas.RAW_SESSIONS.names) | expected


def test_unpivot_wide_matrix_preserves_nulls(spark, tmp_path):
    wide_df = raw_files.read_wide_matrix(
        spark, write_files(tmp_path, {"m.csv": ",7,8\n1,0.5,\n"})
    )
    cells = collect_rows(raw_files.unpivot_measure(wide_df, "price"), "grid_id")
    assert [tuple(cell.values()) for cell in cells] == [(1, 7, 0.5), (1, 8, None)]


def test_stored_tables_export_as_csv(spark, tmp_path, out_dir):
    row = {
        "sheet_id": 1,
        "cells": [0.5, None],
        "received_at": datetime(2025, 3, 9, 2, 30),
    }
    data_dir = write_tables(tmp_path / "in", price_matrix=[row])
    (manifest_row,) = collect_rows(conversion.export_csv(spark, data_dir, out_dir))
    (part_file,) = Path(manifest_row["path"]).glob("part-*")
    assert part_file.read_text().splitlines() == [
        "sheet_id,timestamp_idx,cells,received_at",
        '1,,"[0.5,null]",2025-03-09 02:30:00.000000',
    ]


def test_malformed_input_is_quarantined_with_reason(spark, odd_dir, out_dir):
    def run_and_collect_quarantined(job, table, *columns):
        job(spark, odd_dir, out_dir)
        quarantined_df = spark.read.parquet(f"{out_dir}/{table}.parquet").select(
            *columns
        )
        return {tuple(row.values()) for row in collect_rows(quarantined_df)}

    exports = run_and_collect_quarantined(
        exchange.read_session_exports, "unreadable_exports", "export_id", "reason"
    )
    assert exports == {(n, "invalid_json") for n in (3, 4, 5, 8)} | {(9, "missing")}
    columns = ("file_id", "line_no", "reason")
    assert run_and_collect_quarantined(
        exchange.read_matrix_files, "rejected_logger_input", *columns
    ) == {
        (0, 6, "bad_slot"),
        (1, 5, "bad_slot"),
        (3, None, "bad_header"),
        (4, None, "bad_header"),
        (7, None, "empty_file"),
    }
    states = run_and_collect_quarantined(
        exchange.restore_policy_state, "unreadable_states", "run_id", "state"
    )
    assert {run_id for run_id, state in states if state == "pricing_state"} == {2, 4}


def test_export_with_trailing_data_is_quarantined(spark, tmp_path, out_dir):
    valid_json = '{"_items":[{"sessionID":"b"}]}'
    exports = [
        {"export_id": 1, "body": valid_json},
        {"export_id": 2, "body": valid_json + ',"_meta":{"a":1}'},
    ]
    data_dir = write_tables(tmp_path / "in", session_exports=exports)
    assert collect_column(
        exchange.read_session_exports(spark, data_dir, out_dir), "export_id"
    ) == [1]
    quarantined_df = spark.read.parquet(f"{out_dir}/unreadable_exports.parquet")
    assert collect_column(quarantined_df, "export_id") == [2]


def test_history_element_of_wrong_type_nulls_only_its_own_fields(spark, tmp_path):
    history = [{"episode": 1, "revenue_gain_pct": 2.5}, 5, None, {"episode": 3}]
    state = json.dumps({"memory": {"episode_history": history}})
    data_dir = write_tables(
        tmp_path, saved_runs=[{"run_id": 1, "monitor_state": state}]
    )
    rows = collect_rows(exchange.saved_episode_history(spark, data_dir), "record_no")
    assert [
        (row["record_no"], row["episode"], row["revenue_gain_pct"]) for row in rows
    ] == [
        (1, 1, 2.5),
        (2, None, None),
        (3, None, None),
        (4, 3, None),
    ]


def test_cli_settings_are_parsed_into_job_options():
    options = cli.parse_job_options(
        pricing.tariff_summary, ["assume.episodes=3", "assume.elasticity=-1"]
    )
    assert options == {"assume": Assumptions(episodes=3, elasticity=-1)}
    assert cli.parse_job_options(pricing.evaluate_episodes, ["policy_dir=/a/b"]) == {
        "policy_dir": "/a/b"
    }
    for invalid_setting in ("episodes=3", "assume.colour=1", "assume.episodes=three"):
        with pytest.raises(ValueError, match="episodes|colour"):
            cli.parse_job_options(pricing.tariff_summary, [invalid_setting])


def test_all_jobs_are_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
