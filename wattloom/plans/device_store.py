"""Storage for the device snapshot and its encoding, built once and shared across studies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.operators.frames import aggregate, stack
from wattloom.plans import devices
from wattloom.plans.devices import DeviceEncoder, DeviceEncoding, EncodedDevices
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.schemas import DEVICE_ATTRIBUTES
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Selects the latest record per device. Initial snapshot rows have no timestamp, so any update takes precedence.
LATEST_RECORD_EXPR = (
    f"max(struct(changed_ts, update_id, {', '.join(DEVICE_ATTRIBUTES)}))"
)


class DeviceStore:
    """Manages the device ``snapshot``, ``encoded`` features, ``chassis`` flags and ``quarantine`` datasets."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.snapshot = StoredDataset(location, "sysinfo")
        self.encoded = StoredDataset(location, "sysinfo_ohe")
        self.chassis = StoredDataset(location, "chastype")
        self.quarantine = StoredDataset(location, "rejected_devices")

    def prepare(
        self, warehouse: Warehouse, refresh_encoding: bool = False
    ) -> DeviceStore:
        """Snapshot and encode the devices, skipping steps that are already complete."""
        self.take_snapshot(warehouse)
        self.encode(refresh_encoding)
        return self

    def take_snapshot(self, warehouse: Warehouse, refresh: bool = False) -> bool:
        """Snapshot the device table unless a complete snapshot exists. Return whether one was written."""
        if not refresh and self.snapshot.is_complete():
            return False
        self.snapshot.write(warehouse["sysinfo"])
        return True

    def records(self) -> DataFrame:
        """Read the device guids and raw attributes from the snapshot."""
        return self.snapshot.read().selectExpr("guid", *DEVICE_ATTRIBUTES)

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert full device records into the snapshot and return it with each device's ``outcome``.

        The latest record is selected by ``changed_ts``, with ``update_id`` as the tiebreaker. Both are persisted,
        so the upsert is idempotent and independent of batching and arrival order.
        """
        snapshot_df = self.snapshot.read()
        if "outcome" not in snapshot_df.columns:
            snapshot_df = snapshot_df.selectExpr("*", "'kept' AS outcome")
        latest_df = aggregate(
            stack([snapshot_df, updates_df]),
            ["guid"],
            record=LATEST_RECORD_EXPR,
            original="count_if(outcome <> 'inserted') > 0",
        )
        outcome_expr = "CASE WHEN record.update_id IS NULL THEN 'kept' WHEN original THEN 'updated' ELSE 'inserted' END"
        fields = [
            f"record.{name}" for name in [*DEVICE_ATTRIBUTES, "update_id", "changed_ts"]
        ]
        self.snapshot.write(
            latest_df.selectExpr("guid", *fields, f"{outcome_expr} AS outcome")
        )
        return self.snapshot.read()

    def encode(self, refresh: bool = False) -> bool:
        """Encode the snapshot unless an encoding already exists. Return whether one was written.

        Devices with an unrecognized age category are quarantined, logged as an error and excluded from the encoding.
        """
        if not refresh and self.encoding_id():
            return False
        records_df = self.records()
        inputs = {"snapshot": self.snapshot.receipt().id}

        def write_features() -> None:
            encoding = DeviceEncoder().fit(records_df)
            self.encoded.write(
                encoding.encode_devices(records_df), inputs, attach=encoding.store
            )

        run_concurrently(
            self.spark,
            write_features,
            lambda: self.chassis.write(devices.chassis(records_df), inputs),
            lambda: quarantine(records_df, self.quarantine, inputs),
        )
        return True

    def encoding(self) -> DeviceEncoding:
        """Load the fitted model that produced the encoded table."""
        return DeviceEncoding.restore(self.encoded.attachment())

    def devices(self) -> EncodedDevices:
        """Load the encoded table together with its fitted model."""
        return EncodedDevices.from_features(self.encoding(), self.encoded.read())

    def encoding_id(self) -> str | None:
        """Return the encoding's ID if all three tables are complete and built from the same snapshot, else None."""
        receipts = [
            dataset.receipt()
            for dataset in (self.encoded, self.chassis, self.quarantine)
        ]
        is_consistent = all(receipts) and all(
            receipt.inputs == receipts[0].inputs for receipt in receipts
        )
        return receipts[0].id if is_consistent else None


def quarantine(
    records_df: DataFrame, dataset: StoredDataset, inputs: dict | None = None
) -> int:
    """Write the device records that cannot be encoded, log an error if there are any, and return their count."""
    n_rejected = (
        dataset.write(devices.get_rejected_records(records_df), inputs).read().count()
    )
    if n_rejected:
        log.error(
            "%d device records have an unlisted age; see %s",
            n_rejected,
            dataset.location,
        )
    return n_rejected


def encode_updates(
    updates_df: DataFrame, encoding: DeviceEncoding, quarantine_dataset: StoredDataset
) -> DataFrame:
    """Deduplicate and encode new device records without refitting, keeping them compatible with a trained model."""
    records_df = updates_df.distinct()
    quarantine(records_df, quarantine_dataset)
    return encoding.transform(
        records_df.selectExpr("update_id", "guid", *devices.ENCODED_ATTRIBUTES)
    )
