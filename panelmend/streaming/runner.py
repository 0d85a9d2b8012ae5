"""Run a stream in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelmend.folders import Location
from panelmend.sinks.table import resolve_output_folder


@dataclass(frozen=True)
class Schedule:
    """Trigger and micro-batch size settings for a stream.

    With an ``interval`` such as ``"5 minutes"``, the stream runs until it is stopped. Without one,
    it processes the files available at startup and then stops.
    """

    interval: str | None = None
    files_per_batch: int = 10_000

    def run(
        self,
        stream_df: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        folder: Location,
        output_mode: str = "append",
    ) -> None:
        """Call ``handle_batch`` with each micro-batch and its id, checkpointing in ``folder``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", (folder / "_checkpoint").path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP = Schedule()


def get_stream_folder(spark: SparkSession, out: str | None, name: str) -> Location:
    """Return a dedicated folder under ``out``, so that streams never share a checkpoint."""
    return resolve_output_folder(spark, out, name) / name
