"""Running streaming queries that belong together: all or none."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_together(spark: SparkSession, starts: Sequence[Callable[[], StreamingQuery]]) -> None:
    """Start queries and wait until all have ended; if one fails, stop the others and raise its error.

    Live queries only end by failing or by being stopped. A query that cannot
    even start stops those before it. While waiting, the session's record of
    terminated queries is cleared, so do not wait for other queries of the same
    session with ``awaitAnyTermination`` meanwhile.
    """
    running: list[StreamingQuery] = []
    try:
        for start in starts:
            running.append(start())
        while True:
            active = any(query.isActive for query in running)
            for query in running:
                error = query.exception()
                if error is not None:
                    raise error
            if not active:
                return
            try:
                spark.streams.awaitAnyTermination()
            except StreamingQueryException:
                pass  # Its query is looked at above, if it is one of these.
            spark.streams.resetTerminated()
    finally:
        for query in running:
            query.stop()
