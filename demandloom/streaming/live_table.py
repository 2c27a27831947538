"""Base class for streaming jobs: a checkpointed stream whose micro-batches upsert into tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandloom.sources.keyed_table import KeyedTable
from demandloom.sources.outputs import OutputFolder


class LiveTable(ABC):
    """A stored `result` table that is updated incrementally from a stream.

    Each write is versioned by its micro-batch ID and depends only on earlier versions, so
    replaying a batch after a restart is idempotent.
    """

    result: KeyedTable

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", self.folder.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query from its last checkpoint and return the result once it terminates."""
        self.follow(stream, every).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.result.read()

    def table(
        self,
        name: str,
        schema: StructType | str,
        key_columns: list[str],
        precedence: Sequence[str] = (),
    ) -> KeyedTable:
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(
            self.folder.subfolder(name), table_schema, key_columns, precedence
        )
