"""Starting, draining and retrying streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """A fixed processing-time trigger, or ``None`` to drain what is available and stop."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def run_until_drained(start: Callable[[], StreamingQuery], retries: int = 3, stop_when_drained: bool = False) -> None:
    """Run a query until its source is drained, restarting it from its checkpoint after a failure.

    Drain-and-stop queries (``availableNow``) end by themselves; a query on a
    fixed interval is stopped by ``stop_when_drained`` once everything
    available has been processed.  A failed micro-batch is not lost: the
    restarted query replays it from the checkpoint, and the sinks ignore what
    the failed attempt already wrote.
    """
    for attempt in range(retries + 1):
        query = start()
        try:
            if stop_when_drained:
                query.processAllAvailable()
                query.stop()
            query.awaitTermination()
            return
        except StreamingQueryException:
            if attempt == retries:
                raise
            log.warning("streaming query failed; restarting from its checkpoint (attempt %d)", attempt + 1)
