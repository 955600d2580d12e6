"""Run options for streaming jobs."""

from dataclasses import dataclass
from enum import StrEnum


class Mode(StrEnum):
    """Determines when a run terminates.

    ``LIVE`` runs until it is stopped. ``CATCH_UP`` processes the available input and exits, leaving
    open windows in the checkpoint for the next run. ``DRAIN`` keeps windows open until all input has been
    read, so rows may arrive in any order, and then closes them all. This permanently ends the
    job: use it to process a backlog or to decommission a job.
    """

    LIVE = "live"
    CATCH_UP = "catch_up"
    DRAIN = "drain"


class Clock(StrEnum):
    """The source of ``arrived_at``. It must stay the same for the lifetime of a job.

    ``RECORDED`` uses the feed's own timestamp, so replays are deterministic. ``LIVE`` uses the
    processing time at the start of each micro-batch, and advances even while the feed is idle.
    """

    RECORDED = "recorded"
    LIVE = "live"


@dataclass(frozen=True)
class RunOptions:
    """Settings for a single run.

    Attributes:
        interval_seconds: The trigger interval of a live run, 20 seconds by default. With the live
            clock it must evenly divide the window duration, and the default is reduced until it does.
        stop_when_idle: Stop a live run once the feed has no new data and no window is open.
    """

    mode: Mode = Mode.CATCH_UP
    clock: Clock = Clock.RECORDED
    interval_seconds: float | None = None
    stop_when_idle: bool = False


CATCH_UP = RunOptions(Mode.CATCH_UP)
DRAIN = RunOptions(Mode.DRAIN)
