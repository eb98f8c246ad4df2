"""Storage layout for the service's persistent state, under one root folder."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from chainsift.address_book import AddressBook
from chainsift.domain.predictions import latest_predictions
from chainsift.functions.verdicts import prediction_to_verdict
from chainsift.models.registry import ModelRegistry
from chainsift.schemas import (
    BIGINT,
    INTS,
    MESSAGE,
    PREDICTION,
    RECORD_POSITION,
    STRING,
    TABLES,
    TIMESTAMP,
    TOPIC_RECORD,
    build_struct,
)
from chainsift.sources.folders import Folder
from chainsift.sources.formats import MESSAGE_PARQUET
from chainsift.sources.logs import BatchLog, KeyedTable
from chainsift.sources.tables import Tables

LANDED = "landed"
QUARANTINED = "quarantined"

_REJECTED_SCHEMA = build_struct(TOPIC_RECORD, reason=STRING)
_ARRIVAL_SCHEMA = build_struct(_REJECTED_SCHEMA, MESSAGE, outcome=STRING)
_POINT_SCHEMA = build_struct(time=BIGINT, counts=INTS, weight=BIGINT)

# ``recency`` is the sort key for topic records: their offset, or their timestamp in microseconds.
_SCORING_SCHEMA = build_struct(
    PREDICTION, model_version=BIGINT, scored_at=TIMESTAMP, recency=BIGINT
)

# An index entry has ``origin`` "log" and a log id, or "topic" and a record offset. Topic records
# are newer than the log used to seed the index, and sort after it.
_INDEX_ENTRY_SCHEMA = build_struct(_SCORING_SCHEMA, origin=STRING, origin_id=BIGINT)
INDEX_ORDER = ["origin", "recency", "origin_id"]

# Larger than any id in a pre-existing prediction log.
_FIRST_LOG_ID = 2**62


def as_log_rows(predictions: DataFrame) -> DataFrame:
    """Convert predictions to ``prediction_log`` rows whose ids sort after the existing ones."""
    id_cols = {
        "log_id": col("recency") + _FIRST_LOG_ID,
        "batch_id": unix_micros("scored_at"),
    }
    return predictions.withColumns(id_cols).select(*TABLES["prediction_log"].names)


class Store:
    """The service's tables, models and streaming checkpoints, which must be moved together.

    ``arrivals`` holds every record read by the landing job, with its ``outcome``, and ``points``
    the training data derived from them. ``predictions`` logs every prediction, ``index`` holds the
    latest per address, and ``unscorable`` the records rejected by the scorer. ``models`` includes
    the ``saved_models`` of ``inherited``. Messages are built from ``addresses``.
    """

    def __init__(self, root: Folder, inherited: Tables | None = None):
        self.root = root
        load_inherited_models = (
            (lambda: inherited["saved_models"]) if inherited else None
        )
        self.models = ModelRegistry(root / "models", load_inherited_models)
        self.arrivals = BatchLog(
            root / "arrivals", _ARRIVAL_SCHEMA, ["outcome"], MESSAGE_PARQUET
        )
        self.points = BatchLog(root / "points", _POINT_SCHEMA)
        self.predictions = BatchLog(
            root / "predictions", build_struct(RECORD_POSITION, _SCORING_SCHEMA)
        )
        self.unscorable = BatchLog(root / "unscorable", _REJECTED_SCHEMA)
        self.index = KeyedTable(
            root / "index", _INDEX_ENTRY_SCHEMA, ["address"], INDEX_ORDER
        )
        self.addresses = AddressBook(root / "addresses")
        self.updating_addresses = threading.Lock()
        self.rejected_requests_folder = root / "rejected_requests"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root.path}/checkpoints/{job_name}"

    def _arrived_as(self, outcome: str, schema: StructType) -> DataFrame:
        return (
            self.arrivals.read().filter(col("outcome") == outcome).select(*schema.names)
        )

    def landed(self) -> DataFrame:
        """Return all successfully parsed records as typed rows."""
        return self._arrived_as(LANDED, build_struct(RECORD_POSITION, MESSAGE))

    def unreadable(self) -> DataFrame:
        """Return the records quarantined by the landing job, with payload and reason."""
        return self._arrived_as(QUARANTINED, _REJECTED_SCHEMA)

    def verdicts(self, addresses: DataFrame | None = None) -> DataFrame:
        """Return the current ``verdict`` per indexed address, optionally only for ``addresses``."""
        entries = self.index.read("address", "prediction", wanted=addresses)
        return entries.select(
            "address", prediction_to_verdict(col("prediction")).alias("verdict")
        )

    def adopt_log(self, log_df: DataFrame) -> None:
        """Seed a new index with the latest row per address from an existing prediction log."""
        latest_df = latest_predictions(
            log_df, *log_df.drop("address", "log_id", "batch_id").columns
        )
        provenance = {
            "origin": lit("log"),
            "origin_id": col("log_id"),
            "recency": col("log_id"),
            "model_version": lit(None).cast(BIGINT),
        }
        self.index.seed(latest_df.withColumns(provenance))
