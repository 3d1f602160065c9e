"""Base classes for using plain dataclasses as ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from mailclock.sources.files import glob_paths, read_text, write_text

# PipelineModel.load reads each stage's class name from its metadata directory.
_MODEL_FILE = "metadata/model.json"


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose hyperparameters are its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class FittedModel(Model, MLReadable, MLWritable):
    """A model whose dataclass fields are saved atomically.

    Fields are serialised to one JSON document. DataFrame fields are written alongside it first.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def to_state(self) -> dict[str, Any]:
        """Return the state needed for prediction, as JSON-serialisable values or DataFrames."""
        return asdict(self)

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        """Restore a model from the output of :meth:`to_state`."""
        return cls(**state)

    def save_version(self, spark: SparkSession, model_dir: str) -> None:
        """Save as the next version in ``model_dir``, keeping older versions for active readers."""
        self.save(
            f"{model_dir}/v{max(_list_saved_versions(spark, model_dir), default=0) + 1}"
        )

    @classmethod
    def load_latest(cls, spark: SparkSession, model_dir: str) -> Self | None:
        """Load the latest fully saved version in ``model_dir``, or return None if there is none."""
        versions = _list_saved_versions(spark, model_dir)
        return cls.load(f"{model_dir}/v{max(versions)}") if versions else None

    @classmethod
    def load_or_fit(
        cls, estimator: Learner, dataset: DataFrame, model_dir: str
    ) -> Self:
        """Load the latest version in ``model_dir``, first fitting and saving one if none exists."""
        spark = dataset.sparkSession
        if not _list_saved_versions(spark, model_dir):
            estimator.fit(dataset).save_version(spark, model_dir)
        return cls.load_latest(spark, model_dir)

    def write(self) -> MLWriter:
        return _JsonWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _JsonReader(cls)


def _list_saved_versions(spark: SparkSession, model_dir: str) -> list[int]:
    files = glob_paths(spark, f"{model_dir}/v[0-9]*/{_MODEL_FILE}")
    return [
        int(file.removesuffix(f"/{_MODEL_FILE}").rsplit("/v", 1)[1]) for file in files
    ]


def _qualified_class_name(model_class: type) -> str:
    return f"{model_class.__module__}.{model_class.__name__}"


class _JsonWriter(MLWriter):
    def __init__(self, model: FittedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        state = self.model.to_state()
        table_names = [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            state.pop(name).write.parquet(f"{path}/{name}", mode="overwrite")
        document = {
            "class": _qualified_class_name(type(self.model)),
            "state": state,
            "tables": table_names,
        }
        write_text(self.sparkSession, f"{path}/{_MODEL_FILE}", json.dumps(document))


class _JsonReader(MLReader):
    def __init__(self, model_class: type[FittedModel]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> FittedModel:
        document = json.loads(read_text(self.sparkSession, f"{path}/{_MODEL_FILE}"))
        if document["class"] != _qualified_class_name(self.model_class):
            raise ValueError(f"{path} holds a {document['class']}.")
        read_parquet = self.sparkSession.read.parquet
        tables = {name: read_parquet(f"{path}/{name}") for name in document["tables"]}
        return self.model_class.from_state(document["state"] | tables)
