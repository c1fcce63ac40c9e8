"""Streaming jobs for power, temperature and CPU readings. Late rows always update their event date's aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.joins import merge_join
from wattloom.operators.weighted import weighted_sum
from wattloom.plans import telemetry
from wattloom.plans.cohort import Cohort
from wattloom.plans.incremental import DailyPowerTable
from wattloom.sources.locations import PathLike
from wattloom.sources.merge_tables import MergeTable, sum_aggregates
from wattloom.sources.schemas import DEVICE_DAY_KEYS
from wattloom.sources.scratch import scratch_scope, materialize
from wattloom.sources.warehouse import ParquetWarehouse
from wattloom.streaming.job import MergeStreamJob


class DailyPowerStream(MergeStreamJob):
    """Maintains daily mean power for each device in the cohort."""

    def __init__(self, warehouse: ParquetWarehouse, cohort: Cohort, folder: PathLike):
        super().__init__(warehouse, folder)
        self.cohort = cohort
        self.power = DailyPowerTable(self.folder / "daily_power")

    def rows(self) -> DataFrame:
        return self.warehouse.stream("package_power").where("dt IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.power.apply(batch_df, self.cohort, batch_id)

    def result(self) -> DataFrame:
        return self.power.read().selectExpr(
            *DEVICE_DAY_KEYS, "mean", "nrs_sum", "n_rows"
        )


class HeatAndPowerStream(MergeStreamJob):
    """Maintains one row of mean temperature and power for each device-day present in both streams.

    The streams are unioned and aggregated by device-day instead of joined. This avoids join fan-out and lets
    either stream lag the other indefinitely.
    """

    _SUMS = {
        "temp_sum": weighted_sum("celsius", "temp_nrs"),
        "temp_nrs": "sum(temp_nrs)",
        "temp_rows": "count_if(NOT is_power)",
        "power_sum": weighted_sum("watts", "power_nrs"),
        "power_nrs": "sum(power_nrs)",
        "power_rows": "count_if(is_power)",
    }

    def __init__(self, warehouse: ParquetWarehouse, cohort: Cohort, folder: PathLike):
        super().__init__(warehouse, folder)
        self.cohort = cohort
        self.sums = MergeTable(self.folder / "heat_and_power")

    def rows(self) -> DataFrame:
        temperature_df = self.warehouse.stream("hw_metrics").where(
            telemetry.IS_TEMPERATURE
        )
        power_df = self.warehouse.stream("package_power")
        streams = [
            temperature_df.selectExpr(
                *DEVICE_DAY_KEYS,
                "false AS is_power",
                "nrs AS temp_nrs",
                "avg_val AS celsius",
            ),
            power_df.selectExpr(
                *DEVICE_DAY_KEYS,
                "true AS is_power",
                "nrs AS power_nrs",
                "mean AS watts",
            ),
        ]
        return stack(streams).where("dt IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sums_df = self.cohort.per_device(
            lambda cohort: aggregate(
                cohort.rows_of(batch_df), DEVICE_DAY_KEYS, **self._SUMS
            )
        )
        self.sums.merge(sums_df, DEVICE_DAY_KEYS, sum_aggregates(*self._SUMS), batch_id)

    def result(self) -> DataFrame:
        matched_df = self.sums.read().where("temp_rows > 0 AND power_rows > 0")
        return matched_df.selectExpr(
            *DEVICE_DAY_KEYS,
            "coalesce(try_divide(temp_sum, temp_nrs), 0D) AS temp_avg",
            "try_divide(power_sum, power_nrs) AS power_mean",
            "temp_rows",
            "power_rows",
        )


class CpuUsageStream(MergeStreamJob):
    """Maintains daily CPU usage scaled by core count.

    Core counts are stored once per device in a separate table, so updating one row rescales all of that device's
    daily usage and no batch has to read historical data.
    """

    def __init__(self, warehouse: ParquetWarehouse, cohort: Cohort, folder: PathLike):
        super().__init__(warehouse, folder)
        self.cohort = cohort
        self.usage = MergeTable(self.folder / "usage")
        self.cores = MergeTable(self.folder / "cores", clustered_by="guid")

    def rows(self) -> DataFrame:
        return self.warehouse.stream("cpu_states")

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sums_df = materialize(
            self.cohort.per_device(
                lambda cohort: telemetry.cpu_sums(cohort.rows_of(batch_df))
            ),
            "cpu_sums",
        )
        usage_df = sums_df.where("total_rows > 0 AND dt IS NOT NULL").selectExpr(
            *DEVICE_DAY_KEYS, "usage_sum", "nrs"
        )
        core_measures = {"top_core": "max(top_core)"}
        cores_df = aggregate(
            sums_df.where("top_core IS NOT NULL"), ["guid"], **core_measures
        )
        run_concurrently(
            self.spark,
            lambda: self.usage.merge(
                usage_df, DEVICE_DAY_KEYS, sum_aggregates("usage_sum", "nrs"), batch_id
            ),
            lambda: self.cores.merge(cores_df, ["guid"], core_measures, batch_id),
        )

    def result(self) -> DataFrame:
        cores_df = self.cores.read().selectExpr(
            "guid", f"{telemetry.cores_from_rank('top_core')} AS cores"
        )
        daily_df = merge_join(self.usage.read(), cores_df, ["guid"])
        return daily_df.selectExpr(
            *DEVICE_DAY_KEYS,
            "cores",
            "cores * try_divide(usage_sum, nrs) AS norm_usage",
            "nrs",
        )
