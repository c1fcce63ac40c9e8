"""Schema definitions for the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Composite key for all daily tables: device ID and calendar date.
DEVICE_DAY_KEYS = ["guid", "dt"]

DEVICE_ATTRIBUTES = [
    "countryname_normalized",
    "modelvendor_normalized",
    "ram",
    "os",
    "num_cores",
    "age_category",
    "graphicsmanuf",
    "cpu_family",
    "cpu_suffix",
    "screensize_category",
    "persona",
    "chassistype",
]

# Maps each telemetry table to its event date column.
TELEMETRY_DATE_COLUMNS = {
    "app_usage": "frgnd_proc_dt",
    "web_visits": "dt",
    "hw_metrics": "dt",
    "cpu_states": "dt",
    "package_power": "dt",
}

# Alternative column names used by source warehouses.
COLUMN_ALIASES = {"num_cores": "#ofcores"}

_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_LONG = LongType()
_DOUBLE = DoubleType()
_ATTRIBUTE_TYPES = dict.fromkeys(DEVICE_ATTRIBUTES, _STRING)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "app_usage": _build_schema(
        guid=_STRING,
        event_name=_STRING,
        frgnd_proc_dt=_DATE,
        frgnd_proc_name=_STRING,
        frgnd_proc_duration_ms=_LONG,
        load_ts=_TIMESTAMP,
    ),
    "web_visits": _build_schema(
        guid=_STRING,
        dt=_DATE,
        browser=_STRING,
        parent_category=_STRING,
        sub_category=_STRING,
        duration_ms=_LONG,
        load_ts=_TIMESTAMP,
    ),
    "hw_metrics": _build_schema(
        guid=_STRING,
        dt=_DATE,
        event_name=_STRING,
        duration_ms=_LONG,
        metric_name=_STRING,
        attribute_metric_level1=_STRING,
        nrs=_LONG,
        avg_val=_DOUBLE,
        load_ts=_TIMESTAMP,
    ),
    "cpu_states": _build_schema(
        guid=_STRING,
        dt=_DATE,
        cpu_id=_STRING,
        sample_count=_LONG,
        average=_DOUBLE,
        load_ts=_TIMESTAMP,
    ),
    "package_power": _build_schema(
        guid=_STRING, dt=_DATE, nrs=_LONG, mean=_DOUBLE, load_ts=_TIMESTAMP
    ),
    "sysinfo": _build_schema(guid=_STRING, **_ATTRIBUTE_TYPES),
    "sysinfo_updates": _build_schema(
        update_id=_LONG, guid=_STRING, **_ATTRIBUTE_TYPES, changed_ts=_TIMESTAMP
    ),
    "cohort": _build_schema(guid=_STRING, study=_STRING),
    "app_categories": _build_schema(frgnd_proc_name=_STRING, sw_category=_STRING),
    "device_uptime": _build_schema(
        guid=_STRING, dt=_DATE, on_hours=_DOUBLE, load_ts=_TIMESTAMP
    ),
    "power_sampling": _build_schema(guid=_STRING, sample_seconds=_DOUBLE),
    "grid_intensity": _build_schema(
        factor_id=_LONG, country=_STRING, valid_from=_DATE, kg_co2e_per_kwh=_DOUBLE
    ),
}
