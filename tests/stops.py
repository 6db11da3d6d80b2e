"""Fault injection: crash a job after its files are written but before they are published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from buycast.sources.table import VersionStore


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_publishing(table_suffix: str = "", after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes to tables whose path ends in ``table_suffix``, then crash on the next."""
    original_publish = VersionStore.publish
    publish_counter = count()

    def publish_or_crash(store: VersionStore, version: int, **manifest) -> None:
        if store.path.endswith(table_suffix) and next(publish_counter) >= after:
            raise SimulatedCrash
        original_publish(store, version, **manifest)

    with patch.object(VersionStore, "publish", publish_or_crash):
        yield
