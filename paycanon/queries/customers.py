"""Customer queries: product usage, identity resolution and PII tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import customers, identity
from paycanon.operators.tokenization import get_secret_from_env
from paycanon.plans.persons import publish_identities, publish_person_view
from paycanon.plans.publish import publish_tokenized
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import json_object
from paycanon.sources.scratch import work_folder


def halal_spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly card and bill spending per customer and spend class, using merchant and biller categories."""
    return customers.halal_spend(
        inputs.events(spark, data_dir), inputs.spend_classes(spark, data_dir)
    )


HALAL_SPEND_BY_CUSTOMER_SQL = f"""
WITH coded AS (
    SELECT *, if(payment_type = 'card', 'mcc', 'biller_category') AS code_kind,
        json_extract_string({json_object("counterparty_metadata")}, code_kind) AS category_code
    FROM payment_events WHERE status = 'settled' AND payment_type IN ('card', 'bill_payment')
)
SELECT *,
    coalesce(100.0 * spend_usd_minor / nullif(sum(spend_usd_minor) OVER (PARTITION BY customer_id, month), 0), 0)
        AS share_pct
FROM (
    SELECT customer_id, date_trunc('month', event_timestamp)::DATE AS month,
        coalesce(spend_class, 'unclassified') AS spend_class, count(*) AS events,
        coalesce(sum(amount_usd_minor), 0)::BIGINT AS spend_usd_minor
    FROM coded LEFT JOIN spend_classes USING (code_kind, category_code) GROUP BY ALL
)
"""


def product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and spending for each combination of cards, transfers and bills."""
    return customers.product_overlap(inputs.events(spark, data_dir))


PRODUCT_OVERLAP_SQL = """
SELECT 'card' IN products AS uses_card, 'transfer' IN products AS uses_transfer,
    'bill_payment' IN products AS uses_bill, count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER () AS customer_share_pct, sum(n)::BIGINT AS events,
    coalesce(sum(cents), 0) / 100 AS volume_usd
FROM (
    SELECT list(DISTINCT payment_type) AS products, count(*) AS n, sum(amount_usd_minor) AS cents
    FROM payment_events WHERE status = 'settled' AND payment_type IN ('card', 'transfer', 'bill_payment')
    GROUP BY customer_id
)
GROUP BY uses_card, uses_transfer, uses_bill
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day distinct paying customers per payment type."""
    return customers.estimated_active_customers(inputs.events(spark, data_dir))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: merchants, billers and accounts with at least 1% of a payment type's settled events."""
    return customers.estimated_heavy_counterparties(inputs.events(spark, data_dir))


def tokenized_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an analyst export of the event store with personal identifiers tokenized.

    The secret is read from the ``PAYCANON_TOKEN_SECRET`` environment variable; the query fails if it is unset.
    """
    secret = get_secret_from_env()
    export_dir = work_folder(spark, "export")
    vault_dir = work_folder(spark, "vault")
    return publish_tokenized(
        inputs.events(spark, data_dir), export_dir, vault_dir, secret
    )


def _resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_identities(
        inputs.profiles(spark, data_dir), work_folder(spark, "persons")
    )


_IDENTITIES_SQL = """
RECURSIVE held AS (
    SELECT * FROM (
        SELECT profile_id, unnest(['p', 'e', 'n']) AS kind, unnest([
            regexp_replace(phone, '[^0-9]', '', 'g'), lower(trim(email, ' ')),
            upper(regexp_replace(national_id, '[^A-Za-z0-9]', '', 'g'))]) AS value
        FROM customer_profiles
    ) WHERE value <> ''
),
spokes AS (SELECT profile_id AS a, min(profile_id) OVER (PARTITION BY kind, value) AS b FROM held),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, profile_id) AS (
    SELECT profile_id, profile_id FROM customer_profiles
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = profile_id WHERE b > origin
),
identities AS (
    SELECT *, count(*) OVER (PARTITION BY identity_id) AS identity_profiles
    FROM customer_profiles
    JOIN (SELECT profile_id, min(origin) AS identity_id FROM reached GROUP BY profile_id) USING (profile_id)
),
newest AS (SELECT DISTINCT ON (squad, customer_id) * FROM identities ORDER BY updated_at DESC, profile_id DESC)"""


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer profiles across squads into identities by matching phone, email or national ID."""
    return _resolve_identities(spark, data_dir).drop("updated_at")


RESOLVE_CUSTOMER_IDENTITIES_SQL = f"""
WITH {_IDENTITIES_SQL} SELECT profile_id, squad, customer_id, identity_id, identity_profiles FROM identities
"""


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs that map to different identities across squads and would corrupt the customer view."""
    return identity.id_conflicts(_resolve_identities(spark, data_dir))


CUSTOMER_ID_CONFLICTS_SQL = f"""
WITH {_IDENTITIES_SQL}
SELECT customer_id, count(*) AS squads, count(DISTINCT identity_id) AS identities,
    min(identity_id) AS first_identity_id, max(identity_id) AS last_identity_id
FROM newest GROUP BY customer_id HAVING first_identity_id < last_identity_id
"""


def customer_360_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer 360 view aggregated by resolved identity rather than customer ID."""
    events = inputs.events(spark, data_dir)
    identities = _resolve_identities(spark, data_dir)
    return publish_person_view(events, identities, work_folder(spark, "persons"))[
        "person_360"
    ]


CUSTOMER_360_BY_IDENTITY_SQL = f"""
WITH {_IDENTITIES_SQL}
SELECT identity_id, count(DISTINCT e.customer_id) AS customer_ids,
    count(*) FILTER (payment_type = 'card') AS card_events,
    count(*) FILTER (payment_type = 'transfer') AS transfer_events,
    count(*) FILTER (payment_type = 'bill_payment') AS bill_events, count(*) AS total_events,
    sum(amount_usd_minor) / 100 AS total_volume_usd, count(DISTINCT payment_type) AS products_used
FROM payment_events e JOIN newest p ON (e.source_squad, e.customer_id) = (p.squad, p.customer_id)
WHERE status = 'settled' GROUP BY identity_id
"""
