"""Adapter interface for mapping a squad's export to the canonical event schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from paycanon.schema import SCHEMA_VERSION, STATUSES

# Column that holds the raw feed row: a struct for CSV rows, a map for JSON rows.
CELLS = "cells"

# Event fields that adapters parse from strings. If one fails to parse, the row gets a parse error.
PARSED_FIELDS = ("status", "amount_minor", "initiated_at", "completed_at")


def cell(name: str) -> Column:
    """Return the raw string value of a feed column, or null if it is empty."""
    return col(CELLS)[name]


@dataclass(frozen=True, eq=False)
class Draft:
    """An event's business fields as expressions over :func:`cell`; unparseable values are null.

    ``step`` distinguishes events of the same payment. It and ``source_event_id`` determine the event id.
    """

    source_event_id: Column
    step: Column
    event_type: Column
    status: Column
    amount_minor: Column
    currency: Column
    customer_id: Column
    counterparty_id: Column
    initiated_at: Column
    completed_at: Column | None = None
    counterparty_name: Column | None = None
    status_reason: Column | None = None


@dataclass(frozen=True, eq=False)
class Adapter:
    """The schema and field mappings of one squad's export.

    Attributes:
        squad: Squad name used in events, quarantine and the feeds directory.
        payment_type: The product, which is also the store's partition value.
        counterparty_type: Type of counterparty in the squad's payments.
        required: Columns that must be present, or the whole export is rejected.
        optional: All other columns that the adapter reads.
        parsed: Maps each of the ``PARSED_FIELDS`` in the feed to its source column. A row with
            multiple parse errors is reported under the first failing field in this order.
        read: Builds the squad's column expressions.
        metadata: Columns copied into ``counterparty_metadata``.
        details: Columns copied into ``payment_method_details``.
    """

    squad: str
    payment_type: str
    counterparty_type: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    parsed: Mapping[str, str]
    read: Callable[[], Draft]
    metadata: tuple[str, ...] = ()
    details: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown := set(self.parsed) - set(PARSED_FIELDS):
            raise ValueError(
                f"{self.squad}: {sorted(unknown)} are not among {PARSED_FIELDS}"
            )
        if undeclared := {*self.parsed.values(), *self.metadata, *self.details} - set(
            self.columns
        ):
            raise ValueError(
                f"{self.squad}: {sorted(undeclared)} are neither required nor optional"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional


@dataclass(frozen=True)
class Registry:
    """Immutable registry of squad adapters; ``register`` returns a new instance."""

    adapters: tuple[Adapter, ...]

    def __iter__(self) -> Iterator[Adapter]:
        return iter(self.adapters)

    def __getitem__(self, squad: str) -> Adapter:
        return {adapter.squad: adapter for adapter in self}[squad]

    def register(self, adapter: Adapter) -> Registry:
        if adapter.squad in self.squads:
            raise ValueError(f"squad {adapter.squad!r} is already registered")
        return Registry((*self.adapters, adapter))

    @property
    def squads(self) -> tuple[str, ...]:
        return tuple(adapter.squad for adapter in self)

    @property
    def vocabulary(self) -> dict[str, tuple[str, ...]]:
        """The allowed values of each enumerated event field."""
        return {
            "schema_version": (SCHEMA_VERSION,),
            "source_squad": self.squads,
            "payment_type": tuple(adapter.payment_type for adapter in self),
            "counterparty_type": tuple(adapter.counterparty_type for adapter in self),
            "status": STATUSES,
        }
