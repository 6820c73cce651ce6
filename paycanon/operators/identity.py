"""Identity resolution across the squads' customer records.

Each squad issues its own customer ids, so one person may have several ids and one id may refer to
different people. Records that share a phone number, email address or national id resolve to one identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    posexplode,
    regexp_replace,
    trim,
    upper,
)

from paycanon.functions.money import to_major_units
from paycanon.functions.text import lower
from paycanon.operators.components import MAX_PASSES, connected_components
from paycanon.operators.marts import (
    PRODUCTS,
    sum_for_product,
    aggregate_settled_by_product,
)
from paycanon.operators.relational import deduplicate_by_key, skew_aware_join


def extract_identifiers(profiles: DataFrame) -> DataFrame:
    """Return ``profile_id``, ``kind`` and the normalised ``value`` for each non-empty identifier."""
    normalised = array(
        regexp_replace("phone", "[^0-9]", ""),
        lower(trim("email")),
        upper(regexp_replace("national_id", "[^A-Za-z0-9]", "")),
    )
    return profiles.select(
        "profile_id", posexplode(normalised).alias("kind", "value")
    ).filter("value <> ''")


def build_edges(profiles: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each profile to the lowest profile id sharing each of its identifiers.

    A value shared by n profiles produces n edges instead of n² pairs, with the same connectivity.
    """
    identifiers = extract_identifiers(profiles)
    min_profile_ids = identifiers.groupBy("kind", "value").agg(
        F.min("profile_id").alias("b")
    )
    return skew_aware_join(identifiers, min_profile_ids, ["kind", "value"]).selectExpr(
        "profile_id AS a", "b"
    )


def resolve_identities(
    profiles: DataFrame, scratch_dir: str, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each profile with its identity's lowest profile id (``identity_id``) and size (``identity_profiles``).

    The result excludes phone, email and national id. It reads from tables written to ``scratch_dir``.
    """
    components = connected_components(build_edges(profiles), scratch_dir, max_passes)
    identities = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    linked_profiles = skew_aware_join(
        components, identities, ["component"]
    ).withColumnRenamed("node", "profile_id")
    return profiles.join(linked_profiles, "profile_id", "left").selectExpr(
        "profile_id",
        "squad",
        "customer_id",
        "coalesce(first, profile_id) AS identity_id",
        "coalesce(size, 1) AS identity_profiles",
        "updated_at",
    )


def current_identities(resolved_profiles: DataFrame) -> DataFrame:
    """Return the ``identity_id`` of the latest profile for each ``squad`` and ``customer_id``."""
    versions = resolved_profiles.select(
        "squad", "customer_id", "identity_id", "updated_at", "profile_id"
    )
    latest_profiles = deduplicate_by_key(
        versions, ["squad", "customer_id"], greatest=["updated_at", "profile_id"]
    )
    return latest_profiles.drop("updated_at", "profile_id")


def id_conflicts(resolved_profiles: DataFrame) -> DataFrame:
    """Find customer ids that currently map to different identities across squads."""
    return (
        current_identities(resolved_profiles)
        .groupBy("customer_id")
        .agg(
            count("*").alias("squads"),
            count_distinct("identity_id").alias("identities"),
            F.min("identity_id").alias("first_identity_id"),
            F.max("identity_id").alias("last_identity_id"),
        )
        .filter("identities > 1")
    )


def attribute_spending(events: DataFrame, resolved_profiles: DataFrame) -> DataFrame:
    """Return settled totals per squad, customer id and product, with ``identity_id`` (null if unmatched).

    Events are aggregated before the join to avoid skew from high-volume customers.
    """
    totals = aggregate_settled_by_product(
        events.withColumnRenamed("source_squad", "squad"), "squad", "customer_id"
    )
    return totals.join(
        current_identities(resolved_profiles), ["squad", "customer_id"], "left"
    )


def spending_per_person(attributed_spending: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`attribute_spending` into one cross-product summary per identity."""
    return (
        attributed_spending.filter("identity_id IS NOT NULL")
        .groupBy("identity_id")
        .agg(
            count_distinct("customer_id").alias("customer_ids"),
            *(
                sum_for_product("events", name).alias(f"{prefix}_events")
                for name, prefix in PRODUCTS.items()
            ),
            F.sum("events").alias("total_events"),
            to_major_units(F.sum("usd_minor")).alias("total_volume_usd"),
            count_distinct("payment_type").alias("products_used"),
        )
    )


def customers_without_profile(attributed_spending: DataFrame) -> DataFrame:
    """Count settled events for each unmatched squad and customer id, which :func:`spending_per_person` excludes."""
    unmatched = attributed_spending.filter("identity_id IS NULL")
    return unmatched.groupBy("squad", "customer_id").agg(
        F.sum("events").alias("events")
    )
