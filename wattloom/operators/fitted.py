"""Base class and JSON persistence for fitted transformers and models."""

from __future__ import annotations

import dataclasses
import typing
from typing import Any

from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from wattloom.sources.locations import Location, PathLike


class Fitted(Model, MLWritable, MLReadable):
    """A ``pyspark.ml`` model that holds small statistics in a dataclass and transforms with native Spark expressions.

    It is saved as one JSON file at the path where ``PipelineModel.load`` expects stage metadata. Writes are atomic and
    the latest version is loaded, so an interrupted save leaves the previous model intact. Loading never executes code
    from the file.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _FittedModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FittedModelReader(cls)

    def store(self, location: Location) -> None:
        """Save the model, overwriting any existing one."""
        self.write().session(location.spark).overwrite().save(location.path)

    @classmethod
    def restore(cls, location: Location):
        """Load a model written by :meth:`store` or ``save``."""
        return cls.read().session(location.spark).load(location.path)


class _FittedModelWriter(MLWriter):
    def __init__(self, model: Fitted):
        super().__init__()
        self.model = model

    def save(self, path: PathLike) -> None:
        metadata_dir = Location(self.sparkSession, path) / "metadata"
        latest_file = metadata_dir.last_entry("part-*")
        if latest_file and not self.shouldOverwrite:
            raise FileExistsError(
                f"{path} already holds a model; use write().overwrite().save(path)"
            )
        version = int(latest_file.path.rpartition("-")[2]) + 1 if latest_file else 0
        metadata = {
            "class": _qualified_class_name(type(self.model)),
            "fit": dataclasses.asdict(self.model),
        }
        (metadata_dir / f"part-{version:09d}").publish_json(metadata)


class _FittedModelReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: PathLike) -> Fitted:
        latest_file = (Location(self.sparkSession, path) / "metadata").last_entry(
            "part-*"
        )
        if not latest_file:
            raise FileNotFoundError(f"there is no model at {path}")
        metadata = latest_file.read_json()
        if metadata["class"] != _qualified_class_name(self.kind):
            raise ValueError(
                f"{path} holds a {metadata['class']}, not a {_qualified_class_name(self.kind)}"
            )
        return from_json(self.kind, metadata["fit"])


def from_json(kind: Any, value: Any) -> Any:
    """Deserialize nested dataclasses from the output of ``dataclasses.asdict``."""
    if dataclasses.is_dataclass(kind):
        type_hints = typing.get_type_hints(kind)
        return kind(
            **{name: from_json(type_hints[name], item) for name, item in value.items()}
        )
    if typing.get_origin(kind) is list:
        return [from_json(typing.get_args(kind)[0], item) for item in value]
    if typing.get_origin(kind) is dict:
        return {
            key: from_json(typing.get_args(kind)[1], item)
            for key, item in value.items()
        }
    return value


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"
