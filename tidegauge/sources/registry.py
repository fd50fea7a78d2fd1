"""Registry of the providers that configs can reference, and their response readers.

Registering a provider is enough for its series to be validated, seeded, ingested and checked:

    register(Provider("LEDGER", lambda landing: read_ledger(landing.responses)))
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from tidegauge.schemas import BLS, CENSUS, RESERVE, TREASURY
from tidegauge.sources.providers import bls, census, reserve, treasury

ALL_SOURCES = "ALL"


class LandedData(Protocol):
    """The inputs available to a provider's reader. `Landing` implements this protocol."""

    runs: DataFrame
    responses: DataFrame
    mapping: DataFrame
    incremental_days: int


@dataclass(frozen=True)
class Provider:
    """A source of observations. Its `name` is case-insensitive, except in `responses`, where it is uppercase.

    `read` returns one result per request, as described in `providers.replies`. Once a result reports an exhausted
    quota, the run's remaining series come from the `fallback` provider. A paginated provider also supplies
    `read_pages`, which returns the individual pages with their `page` and `figures` columns.
    """

    name: str
    read: Callable[[LandedData], DataFrame]
    fallback: str | None = None
    read_pages: Callable[[LandedData], DataFrame] | None = None


_providers: dict[str, Provider] = {}


def register(new_provider: Provider) -> Provider:
    """Register a provider for all jobs in this process, and return it with its name uppercased."""
    name = new_provider.name.upper()
    if not re.fullmatch("[A-Z][A-Z0-9_]*", name) or name in (*_providers, ALL_SOURCES):
        raise ValueError(
            f"The source name {new_provider.name!r} is taken, or is no plain word."
        )
    _providers[name] = replace(
        new_provider,
        name=name,
        fallback=new_provider.fallback and provider(new_provider.fallback).name,
    )
    return _providers[name]


@contextmanager
def registered(new_provider: Provider) -> Iterator[Provider]:
    """Temporarily register a provider for jobs planned inside the `with` block."""
    registered_provider = register(new_provider)
    try:
        yield registered_provider
    finally:
        del _providers[registered_provider.name]


def provider(name: str) -> Provider:
    """Look up a provider by name, ignoring case."""
    if found := _providers.get(name.strip().upper()):
        return found
    raise ValueError(
        f"Unknown source {name!r}; the available ones are {', '.join(_providers)}."
    )


def get_source_names() -> tuple[str, ...]:
    """Return all provider names in registration order."""
    return tuple(_providers)


register(Provider(RESERVE, lambda landing: reserve.read(landing.responses)))
register(Provider(BLS, lambda landing: bls.read(landing.responses), fallback=RESERVE))
register(
    Provider(
        TREASURY,
        lambda landing: treasury.read(landing.responses, landing.mapping),
        read_pages=lambda landing: treasury.pages(landing.responses, landing.mapping),
    )
)
register(
    Provider(
        CENSUS,
        lambda landing: census.read(
            landing.responses, landing.mapping, landing.runs, landing.incremental_days
        ),
    )
)
