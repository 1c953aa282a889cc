"""Input data for a plan, read from a folder of exported tables or a live store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsekeep.functions.keys import body_size
from pulsekeep.runtime import repartition_for_parsing
from pulsekeep.schemas import (
    INCIDENTS,
    KINDS,
    METRICS,
    OBJECT_SCHEMA,
    PAYLOAD_SCHEMA,
    SERVICES,
    PayloadKind,
)
from pulsekeep.sources.store import Store

RAW_OBJECTS = "raw_objects"
PAYLOAD_LOGS = {
    SERVICES: "service_payloads",
    METRICS: "metric_payloads",
    INCIDENTS: "incident_payloads",
}


class Dataset:
    """Reader for the service catalogue, metric samples, incidents, request logs and raw objects at a location.

    An export has one ``<name>.parquet`` file or folder for each. If the location is a store
    instead, its own tables and raw zone are read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._store = Store(spark, location)
        self._is_store = self._store.metrics.exists()

    @property
    def services(self) -> DataFrame:
        return self._table(SERVICES)

    @property
    def metrics(self) -> DataFrame:
        return self._table(METRICS)

    @property
    def incidents(self) -> DataFrame:
        return self._table(INCIDENTS)

    @property
    def sample_history(self) -> tuple[DataFrame, DataFrame | None]:
        """The retained samples and the per-service aggregates of expired samples (None if none have expired)."""
        if not self._is_store:
            return self.metrics, None
        snapshot = self._store.metrics.history()
        return snapshot.rows, snapshot.expired

    @property
    def raw_objects(self) -> DataFrame:
        return (
            self._store.raw.objects()
            if self._is_store
            else self._exported(RAW_OBJECTS, OBJECT_SCHEMA)
        )

    @property
    def raw_objects_to_parse(self) -> DataFrame:
        """The rows of :attr:`raw_objects`, partitioned so that parsing uses all cores."""
        return (
            self._store.raw.objects_to_parse()
            if self._is_store
            else self._bodies(RAW_OBJECTS, OBJECT_SCHEMA)
        )

    @property
    def all_payloads(self) -> dict[PayloadKind, DataFrame]:
        return {kind: self.payloads(kind) for kind in KINDS}

    def raw_sizes(self, prefixes: Sequence[str]) -> DataFrame:
        """Return ``object_key`` and ``size_bytes`` of raw objects. Only a store is filtered by ``prefixes``."""
        return (
            self._store.raw.sizes(prefixes)
            if self._is_store
            else self.raw_objects.select("object_key", body_size())
        )

    def payloads(self, kind: PayloadKind) -> DataFrame:
        return self._bodies(PAYLOAD_LOGS[kind], PAYLOAD_SCHEMA)

    def _table(self, kind: PayloadKind) -> DataFrame:
        table = self._store.tables[kind.table]
        return (
            table.read() if self._is_store else self._exported(kind.table, table.schema)
        )

    def _exported(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            (self._store.root / f"{name}.parquet").pattern
        )

    def _bodies(self, name: str, schema: StructType) -> DataFrame:
        return repartition_for_parsing(
            self._exported(name, schema), (self._store.root / f"{name}.parquet").size()
        )
