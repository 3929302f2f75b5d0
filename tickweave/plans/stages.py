"""Named pipeline stages that write intermediate results to storage, so a run can resume after any stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage fails. ``stage`` holds its name and ``__cause__`` holds the original exception."""

    def __init__(self, stage: str, error: Exception) -> None:
        super().__init__(f"stage {stage!r} failed: {error}")
        self.stage, self.__cause__ = stage, error


def run_stages(
    stages: Mapping[str, Callable[[], object]], skip: Collection[str] = ()
) -> None:
    """Run the stages that are not in ``skip``, in order, stopping at the first failure."""
    unknown_stages = sorted(set(skip) - set(stages))
    if unknown_stages:
        raise ValueError(
            f"cannot skip {', '.join(unknown_stages)}; the stages are {', '.join(stages)}"
        )
    for name, stage_fn in stages.items():
        if name in skip:
            log.info("stage %s is skipped", name)
            continue
        log.info("stage %s starts", name)
        try:
            stage_fn()
        except Exception as error:
            raise StageFailedError(name, error) from error
