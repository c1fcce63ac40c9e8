"""Streaming job for device update records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import column_name
from wattloom.operators.frames import aggregate
from wattloom.plans import devices
from wattloom.plans.device_store import LATEST_RECORD_EXPR
from wattloom.plans.devices import DeviceEncoding
from wattloom.sources.locations import PathLike
from wattloom.sources.merge_tables import MergeTable, sum_aggregates
from wattloom.sources.warehouse import ParquetWarehouse
from wattloom.streaming.job import MergeStreamJob
from wattloom.streaming.ledger import SeenKeyStore

# Update IDs increase in arrival order, so bucketing by ID range limits each batch to the last few files.
_ID_BUCKET_EXPR = "update_id DIV 1000000"


class DeviceStateStream(MergeStreamJob):
    """Upserts each changed device's latest record using a fixed encoding, and quarantines records with an unknown age.

    In addition to its features, each device row has ``n_updates``, ``portable``, and ``n_unseen``: the number of
    attributes whose category is unknown to the encoding. Refit the encoding when ``n_unseen`` increases. Each batch
    encodes only the devices it updates; only the update IDs of earlier records are retained.
    """

    def __init__(
        self, warehouse: ParquetWarehouse, encoding: DeviceEncoding, folder: PathLike
    ):
        super().__init__(warehouse, folder)
        self.encoding = encoding
        self.seen = SeenKeyStore(
            MergeTable(self.folder / "update_ids", _ID_BUCKET_EXPR),
            ["update_id"],
            _update_id_range_filter,
        )
        self.current = MergeTable(self.folder / "devices", clustered_by="guid")
        self.quarantine = MergeTable(self.folder / "rejected", _ID_BUCKET_EXPR)

    def rows(self) -> DataFrame:
        return self.warehouse.stream("sysinfo_updates")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_new_records(records: DataFrame) -> None:
            new_df = records.where("is_new").drop("is_new")
            encoded_df = self._encode_latest(new_df.where(devices.CAN_BE_ENCODED))
            updates_df = encoded_df.selectExpr(
                "guid", "n_updates", "struct(* EXCEPT (guid, n_updates)) AS record"
            )
            merge_exprs = sum_aggregates("n_updates") | {
                "record": "max_by(record, (record.changed_ts, record.update_id))"
            }
            run_concurrently(
                self.spark,
                lambda: self.current.merge(updates_df, ["guid"], merge_exprs, batch_id),
                lambda: self.quarantine.merge(
                    devices.get_rejected_records(new_df), ["update_id"], {}, batch_id
                ),
            )

        self.seen.record(batch.distinct(), batch_id, upsert_new_records)

    def result(self) -> DataFrame:
        return self.current.read().selectExpr("guid", "n_updates", "record.*")

    def _encode_latest(self, records: DataFrame) -> DataFrame:
        latest_df = aggregate(
            records, ["guid"], n_updates="count(*)", record=LATEST_RECORD_EXPR
        )
        flagged_df = latest_df.selectExpr("guid", "n_updates", "record.*").selectExpr(
            "*", f"{devices.PORTABLE_FLAG_EXPR} AS portable"
        )
        known_count_expr = sql.total(
            [column_name(feature) for feature in self.encoding.indicators.features()]
        )
        unseen_count_expr = f"{len(devices.CATEGORICAL_ATTRIBUTES)} - int({known_count_expr}) AS n_unseen"
        return self.encoding.transform(flagged_df).selectExpr("*", unseen_count_expr)


def _update_id_range_filter(records: DataFrame) -> Column:
    return F.col("update_id").between(
        *records.selectExpr("min(update_id)", "max(update_id)").first()
    )
