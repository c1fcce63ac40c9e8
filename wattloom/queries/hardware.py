"""Snapshotting, cleaning and encoding the hardware attributes of all devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.encoding import ModeImputer, OneHotEncoder
from wattloom.operators.frames import to_long
from wattloom.plans import devices
from wattloom.plans.device_store import DeviceStore, encode_updates
from wattloom.plans.devices import DeviceEncoder, DeviceEncoding
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.scratch import create_scratch_folder
from wattloom.sources.warehouse import ParquetWarehouse, Warehouse


def _ensure_device_snapshot(warehouse: Warehouse) -> DeviceStore:
    store = DeviceStore(create_scratch_folder(warehouse.spark, "shared"))
    store.take_snapshot(warehouse)
    return store


def _load_saved_encoding(warehouse: Warehouse) -> DeviceEncoding:
    folder = create_scratch_folder(warehouse.spark, "encoder")
    DeviceEncoder().fit(warehouse["sysinfo"]).store(folder)
    return DeviceEncoding.restore(folder)


def device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the device table to a folder shared by all studies and return the snapshot."""
    return _ensure_device_snapshot(ParquetWarehouse(spark, data_dir)).records()


def device_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert device updates into a stored snapshot and return the outcome for each device."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return (
        _ensure_device_snapshot(warehouse)
        .upsert(warehouse["sysinfo_updates"])
        .drop("changed_ts")
    )


def device_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device attributes with missing-value markers, processor line and screen size normalised."""
    return devices.clean_records(ParquetWarehouse(spark, data_dir)["sysinfo"]).drop(
        "chassistype"
    )


def chassis_portable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each device as portable or non-portable based on its chassis type."""
    return devices.chassis(ParquetWarehouse(spark, data_dir)["sysinfo"])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode chassis type, the only device attribute excluded from the standard features."""
    chassis_df = ParquetWarehouse(spark, data_dir)["sysinfo"].selectExpr(
        "guid", "chassistype"
    )
    return to_long(
        OneHotEncoder(["chassistype"]).fit(chassis_df).transform(chassis_df), ["guid"]
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode age as an ordinal from 0 to 7 for each device with a recognised age category."""
    accepted_df = devices.accepted(ParquetWarehouse(spark, data_dir)["sysinfo"])
    return devices.AGE_ENCODER.transform(
        accepted_df.selectExpr("guid", devices.AGE_ENCODER.column)
    )


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing memory, core count and screen size with the mode, keeping the original units."""
    accepted_df = devices.accepted(ParquetWarehouse(spark, data_dir)["sysinfo"])
    numeric_df = accepted_df.selectExpr("guid", *devices.NUMERIC_ATTRIBUTES)
    return ModeImputer(devices.NUMERIC_ATTRIBUTES).fit(numeric_df).transform(numeric_df)


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded device and chassis tables, and return one row per encoded device and feature."""
    store = _ensure_device_snapshot(ParquetWarehouse(spark, data_dir))
    store.encode()
    return to_long(store.encoded.read(), ["guid"])


def device_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the device encoding, then reload it and return its summary."""
    return _load_saved_encoding(ParquetWarehouse(spark, data_dir)).describe(spark)


def encode_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved encoding to device updates, returning one row per update and feature."""
    warehouse = ParquetWarehouse(spark, data_dir)
    quarantine = StoredDataset(
        create_scratch_folder(spark, "quarantine"), "rejected_updates"
    )
    encoded_df = encode_updates(
        warehouse["sysinfo_updates"], _load_saved_encoding(warehouse), quarantine
    )
    return to_long(encoded_df, ["update_id", "guid"]).selectExpr(
        "update_id", "feature", "guid", "feature_value"
    )
