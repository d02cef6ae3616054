"""End-to-end medallion pipeline: ingest new files into bronze, then rebuild silver and gold.

Layers exchange data only through persisted tables, so a failed run can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from tallyguard.operators.unions import union_all
from tallyguard.plans.gold import rebuild_gold
from tallyguard.plans.silver import rebuild_silver
from tallyguard.sources.feeds import SOURCES, Source
from tallyguard.sources.lakehouse import Lakehouse
from tallyguard.streaming.ingest import CATCH_UP_FILES, ingest_sources

_log = logging.getLogger(__name__)


class StageOutcome(NamedTuple):
    """A stage's ``status`` (succeeded, failed or skipped) and, on success, its ``rows_written``."""

    stage: str
    status: str
    rows_written: int | None = None


class StageFailed(RuntimeError):
    """A stage failed and later stages were skipped. ``outcomes`` holds the result of each stage."""

    def __init__(self, stage: str, outcomes: Sequence[StageOutcome]):
        super().__init__(f"the {stage} stage failed")
        self.outcomes = list(outcomes)


def run_medallion(
    lake: Lakehouse,
    sources: Sequence[Source] = SOURCES,
    files_per_batch: int = CATCH_UP_FILES,
) -> list[StageOutcome]:
    """Run the bronze, silver and gold stages in order, stopping if one fails for any source."""
    stages: dict[str, Callable[[], int]] = {
        "bronze": lambda: ingest_sources(lake, sources, files_per_batch),
        "silver": lambda: union_all(rebuild_silver(lake, sources)).count(),
        "gold": lambda: rebuild_gold(lake).count(),
    }
    outcomes = {stage: StageOutcome(stage, "skipped") for stage in stages}
    for stage, run_stage in stages.items():
        try:
            outcomes[stage] = StageOutcome(stage, "succeeded", run_stage())
        except Exception as error:
            outcomes[stage] = StageOutcome(stage, "failed")
            raise StageFailed(stage, list(outcomes.values())) from error
        _log.info("%s %s: %d rows written", *outcomes[stage])
    return list(outcomes.values())
