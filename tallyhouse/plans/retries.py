"""Retry idempotent steps on failures that persist beyond Spark's own task retries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 2
    delay_seconds: float = 0

    def run(self, step: str, action: Callable[[], Result]) -> Result:
        """Run `action`, retrying on failure. Interrupts propagate immediately and are not retried."""
        for attempt in range(1, self.times + 1):
            try:
                return action()
            except Exception as error:
                log.warning(
                    "%s failed in attempt %d of %d: %s",
                    step,
                    attempt,
                    self.times + 1,
                    error,
                )
                time.sleep(self.delay_seconds)
        return action()
