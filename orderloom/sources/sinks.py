"""Output sinks for a pipeline run: a JSON Lines folder or a catalog database."""

from abc import ABC, abstractmethod
from enum import StrEnum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.files import Folder
from orderloom.sources.jsonl import read_jsonl, write_jsonl

DEFAULT_DATABASE = "etl_dataset"


class RunState(StrEnum):
    """The state of the most recent run."""

    STARTED = "started"
    STAGED = "staged"
    FINISHED = "finished"


class Sink(ABC):
    """A set of named outputs, with a state marker tracking the latest run's write progress."""

    @abstractmethod
    def write(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named output."""

    @abstractmethod
    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the named output."""

    @abstractmethod
    def mark(self, state: RunState) -> None:
        """Record the state of the current run."""

    @abstractmethod
    def is_marked(self, state: RunState) -> bool:
        """Return whether the latest run's recorded state equals `state`."""

    def is_finished(self) -> bool:
        """Return whether the outputs come from a single completed run."""
        return self.is_marked(RunState.FINISHED)


def require_setting(value: str | None, name: str) -> str:
    """Return a required setting, raising `ValueError` if it is missing or blank."""
    if not value or not value.strip():
        raise ValueError(f"{name} must be set")
    return value


def overwrite_table(rows: DataFrame, name: str, **options: str) -> None:
    """Overwrite the catalog table `name`, creating it if necessary."""
    rows.write.mode("overwrite").options(**options).saveAsTable(name)


class JsonlSink(Sink):
    """Stores each output as a subfolder of JSON Lines shards, and the run state in `_RUN_STATE`."""

    _MARK = "_RUN_STATE"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, require_setting(folder, "the output folder"))

    def write(self, name: str, rows: DataFrame) -> None:
        write_jsonl(rows, f"{self._folder.path}/{name}")

    def read(self, name: str, schema: StructType) -> DataFrame:
        return read_jsonl(self._spark, f"{self._folder.path}/{name}", schema)

    def mark(self, state: RunState) -> None:
        self._folder.write_text(self._MARK, state)

    def is_marked(self, state: RunState) -> bool:
        return (
            self._folder.has(self._MARK) and self._folder.read_text(self._MARK) == state
        )


class CatalogSink(Sink):
    """Stores each output as a table, and the run state in the one-row table `orders_run_state`."""

    _MARK = "orders_run_state"

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE):
        self._spark = spark
        parts = require_setting(database, "the database").split(".")
        self._database = ".".join("`" + part.replace("`", "``") + "`" for part in parts)

    def write(self, name: str, rows: DataFrame) -> None:
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        database = self._spark.catalog.getDatabase(self._database)
        options = {}
        in_memory = (
            self._spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if in_memory and database.catalog == "spark_catalog":
            # The in-memory catalog loses tables between sessions, then rejects their old locations.
            options["path"] = f"{unquote(database.locationUri)}/{name}"
        overwrite_table(rows, f"{self._database}.{name}", **options)

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.table(f"{self._database}.{name}").select(*schema.names)

    def mark(self, state: RunState) -> None:
        self.write(
            self._MARK,
            self._spark.sql("SELECT :state AS state", {"state": state.value}),
        )

    def is_marked(self, state: RunState) -> bool:
        table = f"{self._database}.{self._MARK}"
        if not self._spark.catalog.tableExists(table):
            return False
        return self._spark.table(table).first() == (state.value,)
