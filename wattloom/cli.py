"""Build telemetry features and models of power draw from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import json
import logging
from collections.abc import Sequence

from wattloom.models.deployment import PowerPredictor
from wattloom.models.training import MODEL_TYPES, TrainedModel, train
from wattloom.plans import investigation
from wattloom.plans.at_source import SqlSource
from wattloom.plans.cohort import FLEET, Cohort
from wattloom.plans.device_store import DeviceStore
from wattloom.plans.incremental import (
    AppTimeTable,
    DailyPowerTable,
    IncrementalFeatureMatrix,
)
from wattloom.plans.investigation import Investigation
from wattloom.plans.panel import Usage
from wattloom.plans.validation import ValidatedTelemetry
from wattloom.queries.catalog import discover_jobs
from wattloom.session import build_session
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.schemas import SCHEMAS
from wattloom.sources.warehouse import ParquetWarehouse, Warehouse
from wattloom.streaming.devices import DeviceStateStream
from wattloom.streaming.monitoring import ModelErrorStream
from wattloom.streaming.readings import (
    CpuUsageStream,
    DailyPowerStream,
    HeatAndPowerStream,
)
from wattloom.streaming.usage import AppTimeStream, ExtractStreams, WebTotalsStream

STREAMS = {
    "extracts": ExtractStreams,
    "daily-power": DailyPowerStream,
    "app-time": AppTimeStream,
    "cpu-usage": CpuUsageStream,
    "heat-and-power": HeatAndPowerStream,
    "web-totals": WebTotalsStream,
}

_OPTIONS = {
    "--tables": {
        "required": True,
        "help": "a folder of <table>.parquet, or catalog:<database>, or a jdbc: address",
    },
    "--shared": {
        "required": True,
        "help": "folder for the device data that all studies share",
    },
    "--folder": {"required": True, "help": "folder for this command's output"},
    "--study": {
        "action": "append",
        "default": [],
        "help": "a study of the cohort table; by default, all of them",
    },
    "--cohort-table": {"help": "a catalog table whose guid column lists the cohort"},
    "--fleet": {
        "action": "store_true",
        "help": "take every reporting device instead of a cohort",
    },
    "--refresh": {
        "action": "store_true",
        "help": "read the source again although its output is stored",
    },
    "--refresh-devices": {
        "action": "store_true",
        "help": "encode the device snapshot again",
    },
    "--merge-updates": {
        "action": "store_true",
        "help": "merge sysinfo_updates into the snapshot",
    },
    "--keep-keys": {"action": "store_true", "help": "keep guid and dt in the matrix"},
    "--model": {"choices": MODEL_TYPES, "default": "lstsq"},
    "--alpha": {"type": float, "default": 1.0, "help": "the lasso's penalty"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default, stop once caught up"
    },
    "--output": {
        "help": "new folder to write the result to as Parquet; by default its first rows are shown"
    },
    "--load": {
        "type": int,
        "required": True,
        "help": "the load's number; one that is already in is skipped",
    },
    "--since": {
        "type": datetime.datetime.fromisoformat,
        "help": "the load's first arrival time, in UTC",
    },
    "--until": {
        "type": datetime.datetime.fromisoformat,
        "help": "the arrival time at which the next load begins",
    },
    "--cutoff": {
        "type": datetime.date.fromisoformat,
        "help": "start anew, fitting on the days before this one",
    },
    "cohort_table": {
        "help": "the warehouse's table whose guid column lists the cohort"
    },
    "name": {"help": "the name to store the result under"},
    "statement": {"help": "a Spark SQL query over the source tables"},
    "table": {"choices": ["daily-power", "app-time"]},
    "study_name": {"help": "a study of the cohort table"},
    "stream": {"choices": list(STREAMS)},
    "job": {
        "choices": list(discover_jobs()),
        "metavar": "job",
        "help": "one of the names that `jobs` lists",
    },
}


def devices(args: argparse.Namespace) -> None:
    """Snapshot the device table and encode it in the shared folder."""
    warehouse = _build_warehouse(args)
    store = DeviceStore(Location(warehouse.spark, args.shared))
    snapshot_taken = store.take_snapshot(warehouse, args.refresh)
    if args.merge_updates:
        store.upsert(warehouse["sysinfo_updates"])
    store.encode(refresh=snapshot_taken or args.merge_updates)


def extract(args: argparse.Namespace) -> None:
    """Extract and store a cohort's five telemetry datasets."""
    warehouse = _build_warehouse(args)
    changes = Investigation(warehouse.spark, args.folder).raw.update(
        warehouse, _cohort(warehouse, args), args.refresh
    )
    print(json.dumps({name: change.outcome for name, change in changes.items()}))


def extract_at_source(args: argparse.Namespace) -> None:
    """Extract the five datasets for a cohort table, pushing the device filter down to the catalog or database."""
    spark = build_session()
    if args.tables.startswith("jdbc:"):
        source = SqlSource.database(spark, args.tables)
    elif args.tables.startswith("catalog:"):
        source = SqlSource.catalog(spark, _get_catalog_table_names(args.tables))
    else:
        raise SystemExit("--tables must be catalog:<database> or a jdbc: address")
    Investigation(spark, args.folder).raw.update_at_source(
        source, args.cohort_table, args.refresh
    )


def build_matrix(args: argparse.Namespace) -> None:
    """Build and store a feature matrix from existing extracts, without reading source telemetry."""
    warehouse = _build_warehouse(args)
    DeviceStore(Location(warehouse.spark, args.shared)).take_snapshot(warehouse)
    flags = {"keep_keys": args.keep_keys, "refresh_devices": args.refresh_devices}
    investigation.build_matrix(
        warehouse["app_categories"], args.shared, args.folder, **flags
    )


def query(args: argparse.Namespace) -> None:
    """Store the result of a custom SQL query as an additional extract."""
    warehouse = _build_warehouse(args)
    Investigation(warehouse.spark, args.folder).raw.store_query(
        warehouse, args.name, args.statement
    )


def validate(args: argparse.Namespace) -> None:
    """Validate all telemetry, store the accepted and quarantined rows, and show the counts."""
    warehouse = _build_warehouse(args)
    summary = (
        ValidatedTelemetry(Location(warehouse.spark, args.folder))
        .validate(warehouse)
        .summary()
    )
    summary.orderBy("source_table", "verdict").show(n=100, truncate=False)


def features(args: argparse.Namespace) -> None:
    """Build and store the feature matrix for a cohort."""
    warehouse = _build_warehouse(args)
    flags = {
        "keep_keys": args.keep_keys,
        "refresh_extracts": args.refresh,
        "refresh_devices": args.refresh_devices,
    }
    investigation.generate_features(
        warehouse, _cohort(warehouse, args), args.shared, args.folder, **flags
    )


def studies(args: argparse.Namespace) -> None:
    """Build and store each study's feature matrix in a separate folder."""
    flags = {"keep_keys": args.keep_keys, "refresh": args.refresh}
    study_stores = investigation.generate_study_features(
        _build_warehouse(args), args.shared, args.folder, **flags
    )
    print(
        json.dumps({name: study.location.path for name, study in study_stores.items()})
    )


def fit(args: argparse.Namespace) -> None:
    """Train on a stored matrix, save the model with its fitted features, and print its metrics."""
    study = Investigation(build_session(), args.folder)
    _save_and_print(study, train(study.matrix.read(), args.model, args.alpha))


def investigate(args: argparse.Namespace) -> None:
    """Run one study from the source tables to a saved model, reusing a stored matrix."""
    warehouse = _build_warehouse(args)
    trained = investigation.run_investigation(
        warehouse, args.study_name, args.shared, args.folder, args.model
    )
    _save_and_print(Investigation(warehouse.spark, args.folder), trained)


def predict(args: argparse.Namespace) -> None:
    """Store a saved model's daily predictions for any cohort."""
    warehouse = _build_warehouse(args)
    output_dir = Investigation(warehouse.spark, args.folder).out
    usage = Usage.of(warehouse, _cohort(warehouse, args))
    predictor = PowerPredictor.restore(output_dir / "predictor")
    StoredDataset(output_dir, "predictions").write(
        predictor.predict(usage, warehouse["sysinfo"])
    )


def merge(args: argparse.Namespace) -> None:
    """Merge one incremental telemetry load into a stored daily table."""
    load = _build_warehouse(args).loaded_between(args.since, args.until)
    folder = Location(load.spark, args.folder)
    if args.table == "daily-power":
        applied = DailyPowerTable(folder).apply(
            load["package_power"], _cohort(load, args), args.load
        )
    else:
        applied = AppTimeTable(folder).apply(
            Usage.of(load, _cohort(load, args)), args.load
        )
    print(json.dumps({"applied": applied}))


def append(args: argparse.Namespace) -> None:
    """Append new days to a feature matrix, reusing the category levels and scaling fitted on its history."""
    warehouse = _build_warehouse(args)
    matrix = IncrementalFeatureMatrix(
        Location(warehouse.spark, args.folder), _cohort(warehouse, args)
    )
    if args.cutoff:
        matrix.store_history(warehouse, args.cutoff)
    print(json.dumps({"levels_without_a_column": matrix.append(warehouse)}))


def stream(args: argparse.Namespace) -> None:
    """Update a table incrementally as telemetry files arrive."""
    warehouse = ParquetWarehouse(build_session(), args.tables)
    STREAMS[args.stream](warehouse, _cohort(warehouse, args), args.folder).run(
        args.every
    )


def stream_devices(args: argparse.Namespace) -> None:
    """Apply the shared encoding to device updates as they arrive."""
    warehouse = ParquetWarehouse(build_session(), args.tables)
    encoding = DeviceStore(Location(warehouse.spark, args.shared)).encoding()
    DeviceStateStream(warehouse, encoding, args.folder).run(args.every)


def monitor(args: argparse.Namespace) -> None:
    """Update the daily error of a study's stored predictions as power readings arrive."""
    warehouse = ParquetWarehouse(build_session(), args.tables)
    output_dir = Investigation(warehouse.spark, args.folder).out
    ModelErrorStream(
        warehouse, StoredDataset(output_dir, "predictions"), output_dir / "monitor"
    ).run(args.every)


def run(args: argparse.Namespace) -> None:
    """Run a built-in job."""
    result = discover_jobs()[args.job](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print("\n".join(f"{name}: {job.__doc__}" for name, job in discover_jobs().items()))


_COMMANDS = {
    devices: "--tables --shared --refresh --merge-updates",
    extract: "--tables --folder --study --cohort-table --fleet --refresh",
    extract_at_source: "cohort_table --tables --folder --refresh",
    build_matrix: "--tables --shared --folder --keep-keys --refresh-devices",
    query: "name statement --tables --folder",
    validate: "--tables --folder",
    features: "--tables --shared --folder --study --cohort-table --fleet --keep-keys --refresh --refresh-devices",
    studies: "--tables --shared --folder --keep-keys --refresh",
    fit: "--folder --model --alpha",
    investigate: "study_name --tables --shared --folder --model",
    predict: "--tables --folder --study --cohort-table --fleet",
    merge: "table --tables --folder --study --cohort-table --fleet --load --since --until",
    append: "--tables --folder --study --cohort-table --fleet --cutoff",
    stream: "stream --tables --folder --study --cohort-table --fleet --every",
    stream_devices: "--tables --shared --folder --every",
    monitor: "--tables --folder --every",
    run: "job --tables --output",
    jobs: "",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    args.handler(args)


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    if args.tables.startswith("jdbc:"):
        return Warehouse.from_jdbc(build_session(), args.tables)
    if args.tables.startswith("catalog:"):
        return Warehouse.from_catalog(
            build_session(), _get_catalog_table_names(args.tables)
        )
    return ParquetWarehouse(build_session(), args.tables)


def _get_catalog_table_names(catalog_uri: str) -> dict[str, str]:
    database = catalog_uri.removeprefix("catalog:")
    return {table: f"{database}.{table}" for table in SCHEMAS if database}


def _cohort(warehouse: Warehouse, args: argparse.Namespace) -> Cohort:
    if args.cohort_table:
        return Cohort(warehouse.spark.table(args.cohort_table))
    return FLEET if args.fleet else Cohort.of_studies(warehouse, *args.study)


def _save_and_print(study: Investigation, trained: TrainedModel) -> None:
    PowerPredictor(study.feature_fit(), trained.model).store(study.out / "predictor")
    print(json.dumps(dataclasses.asdict(trained), indent=2, ensure_ascii=False))
