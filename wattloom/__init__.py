"""Device telemetry features and power-draw models on Apache Spark."""

from wattloom.models.training import Experiment, TrainedModel, train
from wattloom.operators.pivot import pivot
from wattloom.plans.at_source import SqlSource
from wattloom.plans.cohort import FLEET, Cohort
from wattloom.plans.investigation import (
    build_matrix,
    generate_features,
    generate_study_features,
    run_investigation,
)
from wattloom.plans.matrix import Features
from wattloom.session import build_session
from wattloom.sources.locations import Location
from wattloom.sources.scratch import scratch_scope
from wattloom.sources.warehouse import ParquetWarehouse, Warehouse

__all__ = [
    "FLEET",
    "Cohort",
    "Experiment",
    "Features",
    "Location",
    "ParquetWarehouse",
    "SqlSource",
    "TrainedModel",
    "Warehouse",
    "build_matrix",
    "build_session",
    "generate_features",
    "generate_study_features",
    "pivot",
    "run_investigation",
    "scratch_scope",
    "train",
]
