"""Structured Streaming versions of the cleaning, audit, retention and epidemic jobs."""


def run_to_end(query) -> None:
    """Waits for an available-now query to finish and surfaces its error, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
