"""Shared query setup and execution for streaming jobs."""

import logging
import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placetally.session import allow_duplicate_json_keys, apply_defaults

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a reader for the output written so far.

    Progress is checkpointed under ``folder``, so a job recreated with the same folder resumes where it stopped.
    Spark may then replay the last batch, so ``on_batch`` must be idempotent. The optional ``look`` callback polls
    for new input. It is called before the query starts and then once per trigger interval.
    """

    stream: DataFrame
    folder: str
    on_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    look: Callable[[], None] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``; if omitted, process available input and stop."""
        # Apply settings first, because a streaming query copies the session configuration when it starts.
        apply_defaults(self.stream.sparkSession)
        allow_duplicate_json_keys(self.stream.sparkSession)
        if self.look:
            self.look()
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        query = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
        if self.look and every:
            threading.Thread(
                target=self._keep_looking,
                args=(query, self._seconds(every)),
                daemon=True,
            ).start()
        return query

    def _seconds(self, interval: str) -> float:
        millis_sql = (
            "SELECT unix_millis(timestamp_millis(0) + CAST(:interval AS INTERVAL))"
        )
        return (
            max(
                1,
                self.stream.sparkSession.sql(
                    millis_sql, {"interval": interval}
                ).first()[0],
            )
            / 1000
        )

    def _keep_looking(self, query: StreamingQuery, interval_seconds: float) -> None:
        """Poll for new input until the query terminates.

        Query failures are suppressed here because they are raised to callers awaiting the query. A failed poll is
        logged and only delays files until the next poll.
        """
        with suppress(StreamingQueryException):
            while not query.awaitTermination(interval_seconds):
                try:
                    self.look()
                except Exception:
                    log.exception("could not look for new input")

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()
