"""One stream written to several outputs, each row to exactly one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .state import read_part, start_batches, write_batch


def start_routes(routed: DataFrame, routes: list[str], root: str, checkpoint: str, **trigger):
    """Write the rows of each route to an output of its own under ``root``.

    ``routed`` has a column ``route`` with one of ``routes``; a row with any
    other value stops the job, as it would be lost. A batch that is repeated
    after a stop replaces what it wrote to every output.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            strays = batch.where(~batch["route"].isin(routes) | batch["route"].isNull()).select("route").head(1)
            if strays:
                raise ValueError(f"no output for the route {strays[0]['route']!r}")
            for route in routes:
                write_batch(batch.where(batch["route"] == route).drop("route"), root, route, batch_id)
        finally:
            batch.unpersist()
    return start_batches(routed, handle, checkpoint, **trigger)


def routed_rows(spark: SparkSession, root: str, route: str) -> DataFrame:
    """What the output of one route holds."""
    return read_part(spark, root, route)
