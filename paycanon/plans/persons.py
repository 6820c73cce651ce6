"""Publish resolved identities and the per-person customer 360 view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paycanon.operators import identity
from paycanon.operators.components import MAX_PASSES
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.tables import write_table, write_tables


def publish_identities(
    profiles: DataFrame, output_dir: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Write and return the mapping from profiles to identities.

    Raises:
        IntegrityError: Identity resolution did not converge. Any existing mapping is left unchanged.
    """
    with temporary_folder(profiles.sparkSession, "identities") as temp_dir:
        return write_table(
            identity.resolve_identities(profiles, temp_dir, max_passes),
            output_dir,
            "identities",
        )


def publish_person_view(
    events: DataFrame, identities: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write settled spending per person, and the customers that have spending but no matching profile."""
    with temporary_folder(events.sparkSession, "person-view") as temp_dir:
        attributed = materialize(
            identity.attribute_spending(events, identities), f"{temp_dir}/attributed"
        )
        tables = {
            "person_360": identity.spending_per_person(attributed),
            "customers_without_profile": identity.customers_without_profile(attributed),
        }
        return write_tables(tables, output_dir)
