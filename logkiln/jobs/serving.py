"""Dashboard serving from the hot tier. Cost scales with snapshot size rather than total history."""

from collections.abc import Sequence

from logkiln.operators.dashboard import SNAPSHOT_SIZE, Dashboard, refresh
from logkiln.operators.filters import DEFAULT_VIEW, EventFilter
from logkiln.sources.tiers import HotStore


def refresh_from_hot_tier(
    hot: HotStore,
    view: EventFilter = DEFAULT_VIEW,
    size: int = SNAPSHOT_SIZE,
    ties: Sequence[str] = (),
) -> Dashboard:
    """Build the dashboard from the store's current contents, regardless of event arrival order.

    The store's most recent data gives a lower bound on the snapshot's event times. The rest of the
    store is read only for events at or after that bound.
    """
    return refresh(hot.read(), view, size, ties, hot.recent_parts())
