"""Running counters computed from the live topics, so feeds do not have to supply them."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from rallyline.functions.numbers import positive
from rallyline.functions.tennis import is_ace
from rallyline.operators import ordered, wire
from rallyline.operators.match_progress import PLAY_ORDER, PLAYER_IN_MATCH
from rallyline.operators.racing import DRIVER_IN_RACE
from rallyline.schemas import ARRIVAL_ORDER, LAP_FEED, TENNIS_FEED, Feed
from rallyline.sources.batch_tables import BatchPublisher
from rallyline.streaming.once import DeduplicationJob
from rallyline.streaming.running_log import RunningAggregateLog


class CounterJob(DeduplicationJob):
    """Keeps the first message per event and adds running aggregates in event-time order."""

    identity = ("event_id",)
    arrival_order = ARRIVAL_ORDER

    feed: Feed
    keys: tuple[str, ...]
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, target: str):
        self._required = ("event_id", *self.keys, "event_time")
        schema = {
            name: self.feed.table.columns[name] for name in self._required + self.inputs
        }
        path = f"{target}/{self.name}"
        self.log = RunningAggregateLog(
            spark, path, schema, self.keys, PLAY_ORDER, self.measures()
        )

    @abstractmethod
    def measures(self) -> dict[str, ordered.RunningAggregate]:
        """Return the running aggregates over ``inputs``, keyed by output column name."""

    def decode(self, stream: DataFrame) -> DataFrame:
        return wire.decode_events(stream, self.feed, self._required, self.inputs)

    def store(self, new_events: DataFrame, batch_id: int) -> None:
        self.log.add(new_events, batch_id)

    def outputs(self) -> list[BatchPublisher]:
        return [self.log.batches]

    def read(self) -> DataFrame:
        """Read all events with the final values of their running aggregates."""
        return self.log.read().select(*self._required, *self.measures())


class AceCountJob(CounterJob):
    """Adds a running ace count per player and match to tennis events."""

    name = "running_aces"
    feed = TENNIS_FEED
    keys = PLAYER_IN_MATCH
    inputs = ("outcome",)

    def measures(self) -> dict[str, ordered.RunningAggregate]:
        return {"running_aces": ordered.count(is_ace())}


class LapNumberJob(CounterJob):
    """Adds the lap number and running best lap time per driver and race to lap events."""

    name = "lap_numbers"
    feed = LAP_FEED
    keys = DRIVER_IN_RACE
    inputs = ("lap_time_seconds",)

    def measures(self) -> dict[str, ordered.RunningAggregate]:
        return {
            "lap_number": ordered.count(),
            "best_so_far": ordered.lowest(positive("lap_time_seconds")),
        }
