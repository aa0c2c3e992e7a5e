from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tests.support.folders import write_rows
from tripmart.schema import TRIP_SCHEMA, UPDATE_SCHEMA
from tripmart.session import session_settings
from tripmart.streaming.runtime import read_landing_stream


@dataclass
class StreamHarness:
    """Manage a landing folder and checkpoint for streaming tests. Each `deliver` call runs a new query."""

    spark: SparkSession
    folder: Path
    schema: StructType
    files: int = 0

    @property
    def checkpoint(self) -> str:
        return str(self.folder / "checkpoint")

    def land(self, *rows: dict) -> Path:
        self.files += 1
        return write_rows(
            self.folder / "landing" / f"{self.files}.parquet", list(rows), self.schema
        )

    def stream(self, **options: int) -> DataFrame:
        return read_landing_stream(
            self.spark, str(self.folder / "landing"), self.schema, **options
        )

    def drain(self, start_query: Callable[..., StreamingQuery]) -> None:
        start_query(self.stream(), checkpoint=self.checkpoint).awaitTermination()

    def deliver(self, start_query: Callable[..., StreamingQuery], *rows: dict) -> None:
        self.land(*rows)
        self.drain(start_query)

    def repeat_last_batch(self, start_query: Callable[..., StreamingQuery]) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.drain(start_query)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def trip_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, TRIP_SCHEMA)


@pytest.fixture
def update_feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path, UPDATE_SCHEMA)
