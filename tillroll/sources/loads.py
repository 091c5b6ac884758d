"""Incremental loads: numbered batches of rows that arrive in the warehouse together."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from tillroll.sources.feeds import Feeds
from tillroll.sources.store import Commit, TableStore
from tillroll.sources.tables import interim_scope

# By default, history is replayed as a backfill followed by two monthly loads.
LOAD_CUTS = (date(2025, 12, 1), date(2026, 1, 1))

MergeFn = Callable[[Commit, Feeds], None]


@dataclass(frozen=True)
class Load:
    """A numbered batch containing the new rows of every feed and full snapshots of the venue lists."""

    number: int
    feeds: Feeds


def split_into_loads(
    feeds: Feeds, cutoff_dates: Sequence[date] = LOAD_CUTS
) -> list[Load]:
    """Split feeds by landing date into loads numbered from 1. Each cutoff date starts a new load."""
    periods = pairwise([None, *cutoff_dates, None])
    return [
        Load(number, feeds.landed(since, before))
        for number, (since, before) in enumerate(periods, start=1)
    ]


def apply_loads(
    merge_fn: MergeFn, store: TableStore, loads: Sequence[Load]
) -> TableStore:
    """Merge each load into the store as one commit, skipping loads that are already committed."""
    for load in loads:
        if not store.has_load(load.number):
            with interim_scope(store.spark), store.begin(load.number) as commit:
                merge_fn(commit, load.feeds)
    return store
