"""Jobs that share a store take turns by themselves: the one that is overtaken does its step again."""

import logging
from collections.abc import Callable
from functools import wraps
from typing import TYPE_CHECKING, Concatenate, ParamSpec, TypeVar

from tidegauge.store.commits import ConcurrentWrite

if TYPE_CHECKING:
    from tidegauge.store.database import Store

logger = logging.getLogger(__name__)

# A step fails only when another has succeeded, so this is about the number of jobs that may change a table at once.
MAX_ATTEMPTS_SETTING = "spark.tidegauge.store.attempts"
DEFAULT_MAX_ATTEMPTS = 8

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def retried(
    step: Callable[Concatenate["Store", Arguments], Result],
) -> Callable[Concatenate["Store", Arguments], Result]:
    """Let a function of a store start again after a `ConcurrentWrite`, which only its last attempt passes on.

    The function has to commit once, and to read anew all stored rows that its change builds on.
    """

    @wraps(step)
    def attempt(
        store: "Store", *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Result:
        for _ in range(
            int(store.spark.conf.get(MAX_ATTEMPTS_SETTING, str(DEFAULT_MAX_ATTEMPTS)))
            - 1
        ):
            try:
                return step(store, *args, **kwargs)
            except ConcurrentWrite:
                logger.info(
                    "Another job has overtaken %s, which starts again.", step.__name__
                )
        return step(store, *args, **kwargs)

    return attempt
