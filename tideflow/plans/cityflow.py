"""The half-hourly city-flow products as one lazily built DataFrame graph.

``CityFlow`` wires the operators together for every day and slot at once:

    pings -> slot_pings -> tag (districts) -> summary (one grouping-sets aggregate)
        summary -> endpoints -> od -> net -> od_flow
                                   \\-> origin/destination totals -> tide
        summary -> per-district counts, grid counts, slot counts
    all products -> value ranges

Nothing is computed until a product is written or collected; shared
sub-results are plain DataFrames.  A single product scans and tags the pings
once; a job that reads several products writes the summary first
(``store_summary``), as separate products would each scan them again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tideflow.operators import counts, flows, slots, spatial, summary
from tideflow.sinks import fs
from tideflow.sources import districts as district_src
from tideflow.sources.tables import read_districts, read_pings

_SLOT = ["day", "slot"]


class CityFlow:
    """All half-hour products for a ping table and a district map."""

    def __init__(
        self,
        pings: DataFrame,
        districts: DataFrame,
        bounds: str = "open",
        cell_size: float = spatial.DEFAULT_CELL_SIZE,
        broadcast_limit_bytes: int = spatial.DEFAULT_BROADCAST_LIMIT_BYTES,
        days=None,
    ):
        self.days = sorted(set(days)) if days else None
        self.pings = slots.restrict_days(pings, days)
        self.raw_districts = districts
        self.bounds = bounds
        self.cell_size = cell_size
        self.broadcast_limit_bytes = broadcast_limit_bytes

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "CityFlow":
        return cls(read_pings(spark, folder), read_districts(spark, folder), **kwargs)

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def districts(self) -> DataFrame:
        """Rounded district rows with numeric id, row id and polygon key."""
        return district_src.prepared(self.raw_districts)

    @cached_property
    def index(self) -> spatial.DistrictIndex:
        return spatial.build_index(self.districts, self.cell_size, self.broadcast_limit_bytes)

    @cached_property
    def calendar(self) -> DataFrame:
        if self.days:  # known days need no look at the pings
            days = self.pings.sparkSession.createDataFrame([(d,) for d in self.days], "day date")
            return slots.calendar_of(days)
        return slots.slot_calendar(self.pings)

    @cached_property
    def slotted(self) -> DataFrame:
        return slots.slot_pings(self.pings, self.bounds)

    @cached_property
    def tagged(self) -> DataFrame:
        """Slotted pings with every containing district row attached."""
        return spatial.tag(self.slotted, self.index)

    @cached_property
    def located(self) -> DataFrame:
        """Every slotted ping once, with the array ``inside`` of the district rows that contain it."""
        return spatial.with_districts(self.slotted, self.index, "inside")

    def tag_pings(self) -> DataFrame:
        return self.tagged.select(
            *slots.SLOT_COLUMNS, "district_id", "name", "cx", "cy"
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Every per-slot grouping of the tagged pings, from one aggregate."""
        return summary.slot_summary(self.tagged)

    def store_summary(self) -> "CityFlow":
        """Write the summary once, as a table in the shared checkpoint folder, for
        plans that read several of its groupings.

        Catalyst pushes each product's grouping filter below the aggregate and
        prunes the aggregates it does not read, so products built on the lazy
        summary each scan and tag the pings again.  The written summary is read
        instead: one scan and one spatial join, and a lost executor never
        replays them.
        """
        self.__dict__["summary"] = fs.stage(self.summary, "slot_summary")
        return self

    # -- flows ----------------------------------------------------------------
    @cached_property
    def endpoints(self) -> DataFrame:
        """Per (day, slot, car): first and last second and the districts seen at each."""
        return flows.per_car_endpoints(summary.per_place(self.summary))

    @cached_property
    def pairs(self) -> DataFrame:
        return flows.pairs_from_endpoints(self.endpoints)

    def first_seen(self) -> DataFrame:
        return flows.first_seen_of(self.endpoints)

    def last_seen(self) -> DataFrame:
        return flows.last_seen_of(self.endpoints)

    @cached_property
    def od_counts(self) -> DataFrame:
        return flows.od_counts(self.pairs)

    @cached_property
    def od_counts_by_id(self) -> DataFrame:
        return flows.od_counts_by_id(self.pairs)

    @cached_property
    def od_net(self) -> DataFrame:
        return flows.od_net(self.od_counts)

    def od_net_by_id(self) -> DataFrame:
        return flows.od_net_by_id(self.od_counts_by_id)

    @cached_property
    def od_flow(self) -> DataFrame:
        return flows.od_flow(self.od_net)

    @cached_property
    def origin_totals(self) -> DataFrame:
        return flows.origin_totals(self.od_counts)

    @cached_property
    def destination_totals(self) -> DataFrame:
        return flows.destination_totals(self.od_counts)

    @cached_property
    def tide_keys(self) -> DataFrame:
        return flows.district_tide_keys(self.od_counts, self.districts)

    def district_tide(self) -> DataFrame:
        return flows.with_rings(self.tide_keys, self.districts)

    @cached_property
    def district_tide_by_id(self) -> DataFrame:
        return flows.by_shape_rows(self.tide_keys, self.districts, "objectid", "i").distinct()

    def district_tide_by_name(self) -> DataFrame:
        return flows.by_shape_rows(self.tide_keys, self.districts, "name", "name")

    # -- counts ---------------------------------------------------------------
    @cached_property
    def ping_count_keys(self) -> DataFrame:
        return counts.district_ping_count_keys(summary.per_district_id(self.summary), self.districts)

    def district_ping_count(self) -> DataFrame:
        return flows.with_rings(self.ping_count_keys, self.districts)

    @cached_property
    def district_ping_count_by_id(self) -> DataFrame:
        return counts.district_ping_count_by_id(summary.per_district_id(self.summary), self.districts)

    def district_ping_count_by_name(self) -> DataFrame:
        return flows.by_shape_rows(self.ping_count_keys, self.districts, "name", "name")

    def grid_count(self, size: float) -> DataFrame:
        if size in summary.GRIDS:
            return counts.grid_from_cells(summary.per_cell(self.summary, size), size)
        return counts.grid_count(self.tagged, size)

    @cached_property
    def slot_tagged_counts(self) -> DataFrame:
        return counts.slot_counts(summary.per_slot(self.summary), self.calendar)

    def product_values(self) -> dict[str, DataFrame]:
        """(day, slot, c) of each legend product, by label."""
        return {
            "STOD": self.od_flow.select(*_SLOT, "c"),
            "STTP": self.tide_keys.select(*_SLOT, "c"),
            "STAGG": self.ping_count_keys.select(*_SLOT, "c"),
            "AGG1": self.grid_count(0.01).select(*_SLOT, "c"),
            "AGG2": self.grid_count(0.02).select(*_SLOT, "c"),
        }

    def product_value_range(self) -> DataFrame:
        return counts.value_range(self.product_values(), self.calendar)
