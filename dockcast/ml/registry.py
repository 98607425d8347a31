"""Model registry: model storage, training run outcomes and the model currently in production."""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.errors import NoModelError
from dockcast.ml.model import DemandModel
from dockcast.sources.storage import Folder, Journal
from dockcast.sources.versioned import VersionedTable

METRICS_FILE = "metrics.json"


class ModelStore:
    """Versioned model storage. Each save writes a new folder, which becomes the latest only once it is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Folder(spark, path).path
        self._saves = Journal(spark, f"{self._path}/_versions")

    def exists(self) -> bool:
        return self._saves.last_number() > 0

    def save(self, model: DemandModel, metrics: dict) -> None:
        """Save the forest, scaling and ``metrics.json`` together as a new version."""
        folder_name = f"model-{uuid.uuid4().hex}"
        model.save(self._spark, f"{self._path}/{folder_name}")
        Folder(self._spark, f"{self._path}/{folder_name}").create_json(
            METRICS_FILE, metrics
        )
        self._saves.write(self._saves.last_number() + 1, {"folder": folder_name})

    def folder(self) -> str:
        """Return the path of the latest model's folder. Its contents are immutable."""
        version = self._saves.last_number()
        if not version:
            raise NoModelError(f"No model has been saved at {self._path}.")
        return f"{self._path}/{self._saves.read(version)['folder']}"

    def load(self) -> DemandModel:
        return DemandModel.load(self._spark, self.folder())

    def metrics(self) -> dict:
        return Folder(self._spark, self.folder()).read_json(METRICS_FILE)


@dataclass(frozen=True)
class Publication:
    """A model version promoted to production at ``since`` (epoch microseconds)."""

    version: int
    since: int
    run_id: str
    rmse: float | None
    model_path: str | None
