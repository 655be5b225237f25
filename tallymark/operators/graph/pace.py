"""Decide when to switch from single-hop supersteps to region-based processing."""

from dataclasses import dataclass

# The factor by which the frontier must grow or shrink for a superstep to count as progress.
_PROGRESS_FACTOR = 1.5
# A superstep that updates this fraction of the users is worth its cost. Each user is updated only
# a few times, so there cannot be many such supersteps.
_ACTIVE_FRACTION = 0.25
# Cost of switching, in supersteps: solving a single region, or partitioning the graph into many.
_ONE_REGION_STEPS, _MANY_REGIONS_STEPS = 2, 24


@dataclass
class FrontierMonitor:
    """Tracks the *frontier*: how many of the ``user_count`` users have updates to propagate.

    In a low-diameter graph the frontier grows and then shrinks geometrically, so convergence is a
    few supersteps away however many have run. In a high-diameter graph it persists. A superstep is
    wasted if its frontier is small and neither a new peak nor a new low since that peak, so
    oscillation does not count as progress. Supersteps continue until the wasted ones have cost as
    much as region-based processing would.
    """

    user_count: int
    peak: int = 0
    low: int = 0
    wasted: int = 0

    def record(self, frontier_size: int) -> None:
        """Record the frontier size at the start or after a superstep."""
        if frontier_size >= _PROGRESS_FACTOR * self.peak:
            self.peak = self.low = frontier_size
        elif _PROGRESS_FACTOR * frontier_size <= self.low:
            self.low = frontier_size
        elif frontier_size < _ACTIVE_FRACTION * self.user_count:
            self.wasted += 1

    def has_stalled(self, fits_one_region: bool) -> bool:
        """Return whether to switch to region-based processing for the remaining work."""
        return self.wasted >= (
            _ONE_REGION_STEPS if fits_one_region else _MANY_REGIONS_STEPS
        )
