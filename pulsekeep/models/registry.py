"""Model registry that saves each training run's model, settings and evaluation metrics in a single commit."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Model, classification
from pyspark.sql import DataFrame

from pulsekeep.sources.commits import CommitLog
from pulsekeep.sources.files import Folder
from pulsekeep.sources.store import Store

_RECORD_FILE = "run.json"
_TABLE = "table"


@dataclass(frozen=True)
class Run:
    """A saved Spark ML classifier or table of weights. ``model_type`` is None if there was no training data."""

    folder: Folder
    model_type: str | None
    settings: dict[str, Any]
    quality: dict[str, Any]

    def load_model(self) -> Model | DataFrame | None:
        if self.model_type is None:
            return None
        if self.model_type == _TABLE:
            return self.folder.spark.read.parquet((self.folder / "model").pattern)
        return getattr(classification, self.model_type).load(
            (self.folder / "model").pattern
        )


class ModelRegistry:
    """Saves and loads the training runs for one model name."""

    def __init__(self, store: Store, name: str):
        self._commits = CommitLog(store.models / name)

    def save(
        self,
        model: Model | DataFrame | None,
        settings: dict[str, Any],
        eval_metrics: dict[str, Any],
    ) -> Run:
        model_type = (
            _TABLE if isinstance(model, DataFrame) else model and type(model).__name__
        )
        metadata = {
            "model_type": model_type,
            "settings": settings,
            "quality": eval_metrics,
        }

        def write_run(folder: Folder) -> None:
            if model_type == _TABLE:
                model.write.parquet((folder / "model").path)
            elif model is not None:
                model.save((folder / "model").path)
            folder.write_text(_RECORD_FILE, json.dumps(metadata, indent=2))

        return Run(self._commits.add(write_run).folder, **metadata)

    def latest(self) -> Run:
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(
                f"no model has been saved in {self._commits.folder.path}"
            )
        return Run(commit.folder, **json.loads(commit.folder.read_text(_RECORD_FILE)))
