"""Map job outcomes to exit codes for a scheduler."""

import logging
from collections.abc import Callable

from salesflow.errors import SalesflowError

log = logging.getLogger(__name__)


def run_with_exit_code(job: Callable[..., object], *args: object) -> int:
    """Run a job and return 0, or log why it failed and return 1."""
    try:
        job(*args)
    except SalesflowError as error:
        log.error("run refused: %s", error)
        return 1
    except Exception:
        log.exception("run failed")
        return 1
    return 0
