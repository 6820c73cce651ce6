"""Per-squad adapters and the registry passed to every job.

To add a squad, describe its export in an :class:`Adapter` and pass ``SQUADS.register(adapter)``
to the jobs. The event envelope, validation, quarantine and store layout need no changes.
"""

from paycanon.adapters.base import Adapter, Draft, Registry, cell
from paycanon.adapters.bills import BILLS
from paycanon.adapters.cards import CARDS
from paycanon.adapters.transfers import TRANSFERS

SQUADS = Registry((CARDS, TRANSFERS, BILLS))

__all__ = [
    "BILLS",
    "CARDS",
    "SQUADS",
    "TRANSFERS",
    "Adapter",
    "Draft",
    "Registry",
    "cell",
]
