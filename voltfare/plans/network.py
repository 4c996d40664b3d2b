"""Access to a charging network's raw tables and the base DataFrames shared by most jobs."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import calendar
from voltfare.operators import demand, episodes, matrices, panel, rolling, sessions
from voltfare.runtime import fingerprint, run_concurrently, repartition_small_scan
from voltfare.sources import files
from voltfare.sources.folder import Folder
from voltfare.sources.schemas import MEASURES


class Network:
    """Lazily loads the tables in ``data_dir``, validating each schema once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        assume: Assumptions = DEFAULT_ASSUMPTIONS,
    ) -> None:
        self.spark, self.assume = spark, assume
        self._folder = Folder(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}

    def open(self, *names: str) -> None:
        """Load the named tables concurrently, validate their schemas and keep them for reuse."""
        unloaded_names = [
            name for name in dict.fromkeys(names) if name not in self._tables
        ]
        tables = run_concurrently(
            self.spark, *(partial(self._folder.read, name) for name in unloaded_names)
        )
        self._tables.update(zip(unloaded_names, tables, strict=True))

    def table(self, name: str) -> DataFrame:
        """Return a raw table with its declared schema."""
        self.open(name)
        return self._tables[name]

    def version(self) -> str:
        """Return a fingerprint of the assumptions and each loaded table's file paths and size."""
        table_metadata = (
            (
                sorted(table.inputFiles()),
                files.total_bytes(self.spark, self._folder.path(name)),
            )
            for name, table in self._tables.items()
        )
        return fingerprint(self.assume, sorted(table_metadata))

    def validated_sessions(self) -> DataFrame:
        """Return every row of the session export with its validation result in ``verdict``."""
        raw_df = repartition_small_scan(
            self.table("charging_sessions"), "connection_time"
        )
        return sessions.validate_sessions(raw_df, self.assume)

    def clean_sessions(self) -> DataFrame:
        """Return valid sessions with all features except station counts, which require a join."""
        return sessions.add_row_features(
            sessions.get_accepted_sessions(self.validated_sessions()), self.assume
        )

    def session_table(self) -> DataFrame:
        """Build the processed session table, estimating skew from raw strings to avoid parsing."""
        raw_df = self.table("charging_sessions")
        valid_df = sessions.get_accepted_sessions(self.validated_sessions())
        skew_upper_bound = sessions.estimate_station_skew(
            raw_df, calendar.export_day_key("connection_time")
        )
        return sessions.session_table(valid_df, self.assume, at_most=skew_upper_bound)

    def matrices(self, measures: Iterable[str] = MEASURES) -> dict[str, DataFrame]:
        """Return the wide-format matrices, keyed by measure."""
        table_names = {measure: f"{measure}_matrix" for measure in measures}
        self.open(*table_names.values())
        return {measure: self._tables[name] for measure, name in table_names.items()}

    def slots(self) -> DataFrame:
        """Return the occupancy matrix rows with their ``timestamp``."""
        return matrices.attach_time(
            self.table("occupancy_matrix"), self.table("time_slots")
        )

    def timed_sheets(self, *measures: str) -> DataFrame:
        """Return wide-format occupancy rows with ``timestamp`` and the values of ``measures``."""
        return matrices.attach_time(self._sheets(*measures), self.table("time_slots"))

    def district_headers(self) -> DataFrame:
        """Return the matrix headers joined with their district attributes."""
        self.open("matrix_headers", "districts")
        return matrices.attach_districts(
            self.table("matrix_headers"), self.table("districts")
        )

    def episode_ends(self) -> list[episodes.EpisodeEnd]:
        """Compute the panel's episode boundaries without reading any matrix cell values."""
        slots_df = self.slots()
        headers_df = self.table("matrix_headers")
        sheet_widths_df = headers_df.groupBy("sheet_id").agg(F.count("*").alias("rows"))
        keys_df = matrices.unpivot_sheets(slots_df, headers_df)
        return episodes.episode_ends(
            keys_df, self.assume.episodes, slots_df.join(sheet_widths_df, "sheet_id")
        )

    def aligned(
        self,
        *measures: str,
        timed: bool = True,
        districts: bool = True,
        episodic: bool = False,
    ) -> DataFrame:
        """Return panel rows with occupancy and ``measures``, reading only the required tables.

        Args:
            measures: Additional measures to include.
            timed: Whether to add the timestamp and calendar columns.
            districts: Whether to add the district attributes.
            episodic: Whether to add ``episode`` and drop rows not assigned to an episode.
        """
        required_by_table = {
            "matrix_headers": True,
            "time_slots": timed,
            "districts": districts,
        }
        self.open(
            *(name for name, is_required in required_by_table.items() if is_required)
        )
        wide_df = self._sheets(*measures)
        if timed:
            wide_df = panel.attach_calendar(wide_df, self.table("time_slots"))
        headers_df = (
            self.district_headers() if districts else self.table("matrix_headers")
        )
        unpivot = partial(matrices.unpivot_sheets, headers=headers_df)
        if episodic:
            return episodes.label_episodes(wide_df, self.episode_ends(), unpivot)
        return unpivot(wide_df)

    def utilization(self, *measures: str, episodic: bool = False) -> DataFrame:
        """Return :meth:`aligned` rows with utilization, plus queue length if volume is requested."""
        panel_df = panel.add_utilization(
            self.aligned(*measures, episodic=episodic), self.assume
        )
        return panel.add_queue(panel_df) if "volume" in measures else panel_df

    def demand_panel(self) -> DataFrame:
        """Build the panel without price and revenue columns."""
        wide_df = self._sheets_by_day("occupancy", "volume")
        return panel.demand_panel(
            wide_df, self.slots(), self.district_headers(), self.assume
        )

    def panel_table(self) -> DataFrame:
        """Build the processed panel table."""
        wide_df = self._sheets_by_day(*MEASURES)
        return panel.panel_table(
            wide_df, self.slots(), self.district_headers(), self.assume
        )

    def hindsight_hours(self) -> DataFrame:
        """Aggregate observed utilization, volume and queue by episode, district and hour of day."""
        observed_df = demand.use_observed_utilization(
            self.utilization("volume", episodic=True)
        )
        return demand.aggregate_district_hours(observed_df, assume=self.assume)

    def hindsight_signal(self) -> DataFrame:
        """Build the demand signal from observed utilization, equivalent to a perfect forecast."""
        return demand.build_pricing_signal(self.hindsight_hours())

    def _sheets(self, *measures: str) -> DataFrame:
        wide_df = matrices.align_measures(self.matrices(["occupancy", *measures]))
        return (
            wide_df
            if measures
            else repartition_small_scan(wide_df, *matrices.SHEET_SLOT_KEY)
        )

    def _sheets_by_day(self, *measures: str) -> DataFrame:
        measure_matrices = self.matrices(measures)
        return rolling.align_by_day(
            measure_matrices, self.table("time_slots"), self.table("matrix_headers")
        )
