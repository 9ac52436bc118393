"""Runs several streaming queries together and restarts those that fail."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

#: Seconds to wait for one query before looking at the next.
LOOK_SECONDS = 0.2


def run_supervised(starts: Mapping[str, Callable[[], StreamingQuery]], attempts: int = 3) -> dict[str, int]:
    """Run queries until all have ended, and return how often each was restarted.

    ``starts`` holds a function per query that starts it from its checkpoint.  A query that
    fails is started again while the others run on.  If it fails ``attempts`` times in a row
    without finishing a micro-batch, the others are stopped and its error is raised.
    """
    running = {name: start() for name, start in starts.items()}
    restarts, in_a_row = dict.fromkeys(starts, 0), dict.fromkeys(starts, 0)
    while running:
        for name, query in list(running.items()):
            try:
                if query.awaitTermination(LOOK_SECONDS):
                    del running[name]
            except StreamingQueryException:
                in_a_row[name] = 1 if query.lastProgress else in_a_row[name] + 1
                if in_a_row[name] >= attempts:
                    for other in running.values():
                        other.stop()
                    raise
                restarts[name] += 1
                running[name] = starts[name]()
    return restarts
