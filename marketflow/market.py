"""Read a market's input tables as batch or streaming DataFrames."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketflow.operators.indexes import index_members
from marketflow.operators.validation import positive_trades, filter_valid_trades
from marketflow.session import COMPACT_SETTINGS, clone_session
from marketflow.sources import broker, schemas
from marketflow.sources.files import Folder
from marketflow.sources.tables import list_current_folders, resolve_current_paths

# Dimension tables up to this size on disk are broadcast. Larger ones are shuffled.
BROADCAST_BYTES = 4 << 20


@dataclass(frozen=True)
class Market:
    """Reads each table in :data:`~marketflow.sources.schemas.TABLES` at ``folder/<name>.parquet``.

    ``locations`` overrides the path per table with a Parquet file or folder or, for a log, a
    ``kafka://`` address. ``files_per_batch`` limits the number of files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    locations: dict[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None

    def __post_init__(self):
        unknown = sorted(self.locations.keys() - schemas.TABLES.keys())
        if unknown:
            raise ValueError(
                f"Unknown tables {unknown}; expected some of {list(schemas.TABLES)}."
            )

    def location(self, table: str) -> str:
        return self.locations.get(table, f"{self.folder}/{table}.parquet")

    def with_locations(self, **locations: str) -> "Market":
        """Return a copy with some table locations overridden, e.g. with another job's output."""
        return replace(self, locations=self.locations | locations)

    def unpaced(self) -> "Market":
        """Return a copy with no rate limit, for jobs that need all files to order their records."""
        return replace(self, files_per_batch=None)

    def compact(self) -> "Market":
        """Return a copy with a cloned session configured to write compact files of log records."""
        return replace(self, spark=clone_session(self.spark, COMPACT_SETTINGS))

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        location = self.location(table)
        if location.startswith(broker.SCHEME):
            return self._from_broker(self.spark.read, table)
        paths = resolve_current_paths(self.spark, location)
        # Drop the columns that partition discovery adds when reading a job's output.
        return (
            self.spark.read.schema(schemas.TABLES[table])
            .parquet(*paths)
            .drop("batch", "log")
        )

    def stream(self, table: str) -> DataFrame:
        """Stream the table from the beginning, picking up new files as they arrive.

        For tables that are fully overwritten, such as a backfill, this reads the current version.
        """
        location = self.location(table)
        if location.startswith(broker.SCHEME):
            return self._from_broker(self.spark.readStream, table)
        if not Folder(self.spark, location).exists():
            raise FileNotFoundError(f"There is no {table} at {location}.")
        # By default Spark ignores new files dated more than a week before the latest file.
        reader = self.spark.readStream.schema(schemas.TABLES[table]).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream accepts a single file, or several folders, only as a glob pattern.
        parent, slash, name = location.rstrip("/").rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        folders = list_current_folders(self.spark, location)
        if folders is not None:
            pattern += f"/{{{','.join(folders) or 'nothing'}}}"
        return reader.parquet(pattern, recursiveFileLookup=True)

    @cached_property
    def instruments(self) -> DataFrame:
        """The instruments table, with a broadcast hint if it is small enough."""
        return self._broadcast_if_small(self.read("instruments"), "instruments")

    @cached_property
    def members(self) -> DataFrame:
        """One row per index and constituent, with its weight and the index's divisor."""
        members = index_members(self.read("index_defs"), self.instruments)
        return self._broadcast_if_small(members, "index_defs")

    @cached_property
    def trades(self) -> DataFrame:
        """The feed's valid trades: those with a volume, a finite price and a listed symbol."""
        return filter_valid_trades(self.read("trades"), self.instruments)

    @cached_property
    def positive_trades(self) -> DataFrame:
        """The subset of :attr:`trades` that can be used to compute ratios and returns."""
        return positive_trades(self.trades)

    def _broadcast_if_small(self, df: DataFrame, table: str) -> DataFrame:
        size_bytes = Folder(self.spark, self.location(table)).size()
        return broadcast(df) if size_bytes <= BROADCAST_BYTES else df

    def _from_broker(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        columns = StructType.fromDDL(schemas.TABLES[table]).names
        return broker.read_log(reader, self.location(table)).select(*columns)
