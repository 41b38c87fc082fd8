"""Run job stages with retries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed stage, and the delay in seconds between attempts."""

    times: int = 1
    delay: float = 0

    def run[T](self, name: str, stage: Callable[[], T]) -> T:
        """Run an idempotent stage, retrying on failure. An exception from the final attempt propagates."""
        log.info("stage: %s", name)
        for _ in range(self.times):
            try:
                return stage()
            except Exception as error:
                log.warning(
                    "stage '%s' failed and is retried in %g s: %s",
                    name,
                    self.delay,
                    error,
                )
                time.sleep(self.delay)
        return stage()
