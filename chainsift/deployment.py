"""Deployment configuration: source, topic and store locations, loaded from a TOML file."""

import os
import re
import tomllib
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from chainsift.errors import SetupError
from chainsift.schemas import TABLES
from chainsift.sources.folders import Folder
from chainsift.sources.sinks import ExternalIndex
from chainsift.sources.tables import Source, Tables
from chainsift.sources.topics import FolderTopic, KafkaTopic, Topic
from chainsift.store import Store, as_log_rows

_SETTINGS = {"data", "store", "sources", "kafka", "indexes"}

T = TypeVar("T")


def _expand_env_vars(value: Any) -> Any:
    """Recursively expand ``${NAME}`` from the environment, so secrets can stay out of the file."""
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise SetupError(f"the environment variable {name} is not set")
    return os.environ[name]


def read_settings(path: str) -> dict[str, Any]:
    """Load settings from a TOML file, rejecting unknown keys so typos aren't silently ignored."""
    try:
        settings = _expand_env_vars(tomllib.loads(Path(path).read_text()))
    except (OSError, tomllib.TOMLDecodeError) as exc:
        raise SetupError(f"can't read {path}: {exc}") from exc
    unknown_keys = (settings.keys() - _SETTINGS) | (
        settings.get("sources", {}).keys() - TABLES.keys()
    )
    if unknown_keys:
        raise SetupError(f"unknown names in {path}: {', '.join(sorted(unknown_keys))}")
    return settings


def _build_from_settings(kind: type[T], *args: Any, **settings: Any) -> T:
    try:
        return kind(*args, **settings)
    except TypeError as exc:
        raise SetupError(f"wrong settings: {exc}") from exc


class Deployment:
    """Builds job dependencies from settings. The store and topic are initialized lazily.

    ``data`` is the source table folder, and ``sources`` maps each table stored elsewhere to the
    arguments of its ``Source`` objects. ``store`` is the store's root path. ``kafka`` holds the
    ``KafkaTopic`` arguments; if omitted, the topic is a folder in the store whose records follow
    those archived in ``contract_messages``. ``indexes`` lists each ``ExternalIndex``'s arguments.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, Any]):
        self.spark = spark
        self._settings = settings
        sources = {
            table: [
                _build_from_settings(Source, **source_config)
                for source_config in source_configs
            ]
            for table, source_configs in settings.get("sources", {}).items()
        }
        self.tables = Tables(spark, settings.get("data"), sources)
        self.indexes = [
            _build_from_settings(ExternalIndex, **index_config)
            for index_config in settings.get("indexes", [])
        ]

    @cached_property
    def store(self) -> Store:
        """The store, seeded with any saved models and predictions from the source tables."""
        if "store" not in self._settings:
            raise SetupError("this job needs a store")
        seed_tables = self.tables if "saved_models" in self.tables else None
        store = Store(Folder(self.spark, self._settings["store"]), seed_tables)
        if "smart_contracts" in self.tables:
            store.models.use_labels(lambda: self.tables["smart_contracts"])
        if (prediction_log := self.earlier_log()) is not None:
            store.adopt_log(prediction_log)
        return store

    def earlier_log(self) -> DataFrame | None:
        """Return the historical prediction log that predates the store, if there is one."""
        return (
            self.tables["prediction_log"] if "prediction_log" in self.tables else None
        )

    def _whole_log(self) -> DataFrame:
        historical_log = self.earlier_log()
        store_log = as_log_rows(self.store.predictions.read())
        return (
            store_log
            if historical_log is None
            else historical_log.unionByName(store_log)
        )

    def current_tables(self) -> Tables:
        """Return the reporting tables, with the store's predictions and models, if any, appended."""
        if "store" not in self._settings:
            return self.tables
        views = {
            "prediction_log": self._whole_log,
            "saved_models": self.store.models.table,
        }
        return self.tables.with_views(**views)

    @cached_property
    def topic(self) -> Topic:
        if "kafka" in self._settings:
            return _build_from_settings(
                KafkaTopic, self.spark, **self._settings["kafka"]
            )
        has_archive = "contract_messages" in self.tables
        archive_sources = (
            self.tables.sources("contract_messages") if has_archive else []
        )
        return FolderTopic(self.store.root / "topic", archive_sources)
