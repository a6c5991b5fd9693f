"""Registry of analyses and models that can be run by name against the stored lake layers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aerolake.operators import (
    areas,
    audits,
    bronze,
    networks,
    seasonality,
    sketches,
    tracks,
    traffic,
)
from aerolake.operators.areas import AreaIndex
from aerolake.operators.encounters import close_encounters
from aerolake.operators.overflights import area_overflights
from aerolake.operators.sampling import stratified_sample
from aerolake.operators.simplify import simplify_tracks
from aerolake.plans import learning
from aerolake.plans.aircraft import store_sketches
from aerolake.schemas import AREA_SHAPE, STATE_EVENT, TRAFFIC
from aerolake.sources.lake import Lake
from aerolake.sources.table import MissingTableError


@dataclass(frozen=True)
class AnalysisInputs:
    """Data sources available to an analysis: the lake and two optional external tables."""

    lake: Lake
    shapes_path: str | None = None
    events_path: str | None = None

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read()

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    @property
    def traffic(self) -> DataFrame:
        return self.lake.gold[TRAFFIC].read()

    @property
    def shapes(self) -> DataFrame:
        return self._read(self.shapes_path, AREA_SHAPE, "area outlines")

    @property
    def events(self) -> DataFrame:
        return self._read(self.events_path, STATE_EVENT, "state events")

    def _read(
        self, path: str | None, schema: StructType, description: str
    ) -> DataFrame:
        if not path:
            raise MissingTableError(f"this needs the path of a table of {description}")
        return self.lake.spark.read.schema(schema).parquet(path)


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "ingest_summary": lambda data: bronze.collection_log(data.bronze),
    "reconcile_layers": lambda data: audits.reconcile_layers(
        data.bronze, data.silver, data.lake.read_gold()
    ),
    "gold_restatements": lambda data: audits.find_gold_restatements(data.bronze),
    "collection_gaps": lambda data: audits.find_collection_gaps(data.bronze),
    "position_staleness": lambda data: audits.position_staleness(data.bronze),
    "ground_rule_audit": lambda data: audits.audit_ground_rule(data.bronze),
    "profile_bronze_columns": lambda data: audits.profile_columns(
        data.bronze.drop("ingestion_ts", "hour")
    ),
    "receiver_coverage": lambda data: audits.receiver_coverage(data.events),
    "traffic_cube": lambda data: traffic.traffic_cube(data.silver),
    "weekday_hour_profile": lambda data: seasonality.weekday_hour_profile(data.traffic),
    "traffic_anomalies": lambda data: seasonality.traffic_anomalies(data.traffic),
    "daily_peak_hours": lambda data: traffic.daily_peak_hours(data.silver),
    "rolling_active_aircraft": lambda data: traffic.rolling_active_aircraft(
        data.silver
    ),
    "country_share_trend": lambda data: traffic.country_share_trend(data.silver),
    "operator_ranking": lambda data: traffic.operator_ranking(data.silver),
    "altitude_band_profile": lambda data: traffic.altitude_bands(data.silver),
    "density_grid": lambda data: traffic.density_grid(data.silver),
    "event_time_traffic": lambda data: traffic.event_time_traffic(data.silver),
    "position_jumps": lambda data: tracks.position_jumps(data.silver),
    "flight_legs": lambda data: tracks.flight_legs(data.silver),
    "aircraft_utilization": lambda data: tracks.daily_utilization(
        tracks.flight_legs(data.silver)
    ),
    "simplify_tracks": lambda data: simplify_tracks(data.silver),
    "callsign_history": lambda data: tracks.callsign_history(data.silver),
    "region_transitions": lambda data: tracks.region_transitions(data.silver),
    "resample_tracks": lambda data: tracks.resample(data.silver),
    "close_encounters": lambda data: close_encounters(data.silver),
    "emergency_squawk_episodes": lambda data: tracks.emergency_episodes(data.bronze),
    "assign_areas": lambda data: AreaIndex(data.shapes).locate(data.silver),
    "area_density": lambda data: areas.area_density(data.silver, data.shapes),
    "box_region_audit": lambda data: areas.audit_region_boxes(
        data.silver, AreaIndex(data.shapes)
    ),
    "area_flow_matrix": lambda data: areas.flow_matrix(
        tracks.flight_legs(data.silver), AreaIndex(data.shapes)
    ),
    "area_overflights": lambda data: area_overflights(data.silver, data.shapes),
    "ground_site_clusters": lambda data: networks.cluster_ground_sites(data.silver),
    "airfield_movements": lambda data: networks.airfield_movements(data.silver),
    "aircraft_callsign_groups": lambda data: networks.callsign_groups(data.silver),
    "airspace_cell_rank": lambda data: networks.rank_cells(data.silver),
    "approx_distinct_aircraft": lambda data: sketches.estimate_aircraft(
        store_sketches(data.lake, data.silver)
    ),
    "approx_flight_quantiles": lambda data: sketches.flight_quantiles(data.silver),
    "approx_frequent_values": lambda data: sketches.frequent_values(data.bronze),
    "approx_region_overlap": lambda data: sketches.region_overlap(data.silver),
    "stratified_silver_sample": lambda data: stratified_sample(data.silver),
    "learn_on_ground": lambda data: learning.learn_ground_flags(
        data.lake, data.bronze
    ).predictions,
    "impute_altitude": lambda data: learning.impute_altitudes(
        data.lake, data.bronze
    ).predictions,
    "forecast_hourly_traffic": lambda data: learning.forecast_traffic(
        data.lake, data.traffic
    ).predictions,
    "forecast_next_day": lambda data: learning.forecast_next_day(
        data.lake, data.traffic
    ),
    "predict_time_to_landing": lambda data: learning.predict_landings(
        data.lake, data.silver, data.bronze
    ).predictions,
    "link_tracks_without_address": lambda data: learning.link_event_tracks(
        data.lake, data.events
    ).predictions,
    "flight_phase_clusters": lambda data: learning.cluster_flight_phases(
        data.lake, data.silver
    ),
    "unusual_flight_scores": lambda data: learning.score_unusual_flights(
        data.lake, data.silver
    ),
    "route_corridors": lambda data: learning.discover_corridors(data.lake, data.silver),
}
