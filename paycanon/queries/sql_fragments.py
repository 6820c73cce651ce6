"""Shared DuckDB SQL fragments used to verify query results."""

from __future__ import annotations

RUN_TIME_SQL = "TIMESTAMPTZ '2026-04-27 12:00:00+00'"

STATUS_ORDER_SQL = "['initiated', 'pending', 'authorized', 'failed', 'settled', 'reversed', 'refunded']"

ERROR_CLASS_SQL = """CASE WHEN starts_with(error_text, '1 validation error') THEN 'ValidationError'
    ELSE left(split_part(error_text, chr(10), 1), 90) END"""

CORRIDOR_SQL = """CASE upper(left(counterparty_id, 2))
    WHEN 'AE' THEN 'UAE (domestic)' WHEN 'IN' THEN 'India' WHEN 'PH' THEN 'Philippines'
    WHEN 'PK' THEN 'Pakistan' WHEN 'BD' THEN 'Bangladesh' WHEN 'EG' THEN 'Egypt' ELSE 'Other' END"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def json_object(column: str) -> str:
    """Build SQL that returns the column's text if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]') THEN {column} END"


def json_field(column: str, key: str) -> str:
    return f"json_extract_string({json_object(column)}, '$.{key}')"


def to_minor_units(amount: str) -> str:
    """Build SQL that scales a plain decimal string by 100 to a HUGEINT, rounding half-even on the string's digits."""
    fraction = f"split_part({amount}, '.', 2)"
    digits = (
        f"'0' || ltrim(split_part({amount}, '.', 1), '+-') || rpad({fraction}, 2, '0')"
    )
    remainder = f"rtrim(substr({fraction}, 3), '0')"
    rounds_up = f"{remainder} > '5' OR ({remainder} = '5' AND contains('13579', right({digits}, 1)))"
    return f"(try_cast({digits} AS HUGEINT) + ({rounds_up})::INT) * if(starts_with({amount}, '-'), -1, 1)"


def _payload_field(
    card_key: str | None, transfer_key: str | None, bill_key: str | None
) -> str:
    key_by_squad = {
        "cards": card_key,
        "transfers": transfer_key,
        "bill_payments": bill_key,
    }
    when_clauses = " ".join(
        f"WHEN '{squad}' THEN body ->> '{key}'"
        for squad, key in key_by_squad.items()
        if key
    )
    return f"nullif(CASE source_squad {when_clauses} END, '')"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    return rf"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN
        try_strptime(replace(left({text}, 16), 'T', ' '), '%Y-%m-%d %H:%M')
        + to_seconds(('0' || regexp_extract({text}, '^.{{16}}:(\d\d)', 1))::INT)
        + to_microseconds(rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::INT)
        - to_minutes(CASE WHEN {text}[-6] IN ('+', '-')
            THEN ({text}[-6] || '1')::INT * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT) ELSE 0 END) END"""


def _parse_dubai_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN
        timezone('Asia/Dubai', try_strptime({text}, '%Y-%m-%d %H:%M:%S')) END"""


def build_validation_ctes(source_sql: str) -> str:
    """Build CTEs that parse and validate rows with a squad and JSON payload, ending in ``vetted`` and ``accepted``."""
    return rf"""
source AS ({source_sql}),
bodies AS (SELECT *, {json_object("raw_payload")} AS body FROM source),
cells AS (
    SELECT *,
        {_payload_field("txn_id", "transfer_uuid", "id")} AS source_event_id,
        {_payload_field("status", "state", "status")} AS word,
        {_strip_whitespace(_payload_field("auth_amount_usd", "amount", "amount"))} AS amount_text,
        {_payload_field("currency_code", None, "currency")} AS currency_text,
        {_payload_field("customer_ref", "customer_id", "customer_id")} AS customer_id,
        {_payload_field("merchant_name", "to_account", "biller_code")} AS party,
        {_payload_field("merchant_name", None, "biller_name")} AS counterparty_name,
        {_strip_whitespace(_payload_field("decline_code", None, None))} AS decline_code,
        {_payload_field("auth_ts", "initiated_at", "scheduled_for")} AS start_text,
        {_payload_field("captured_ts", "settled_at", "executed_at")} AS end_text
    FROM bodies
),
kinds(source_squad, payment_type, counterparty_type) AS (
    VALUES ('cards', 'card', 'merchant'), ('transfers', 'transfer', 'account'),
           ('bill_payments', 'bill_payment', 'biller')
),
words(squad, folded, if_ended, step, event_type, status) AS (
    VALUES ('cards', 'APPROVED', false, 'card_auth', 'card_auth', 'authorized'),
           ('cards', 'APPROVED', true, 'card_capture', 'card_capture', 'settled'),
           ('cards', 'DECLINED', NULL, 'card_auth', 'card_auth', 'failed'),
           ('cards', 'REVERSED', NULL, 'card_reversal', 'card_reversal', 'reversed'),
           ('transfers', 'COMPLETED', NULL, 'COMPLETED', 'transfer_settled', 'settled'),
           ('transfers', 'PENDING', NULL, 'PENDING', 'transfer_initiated', 'pending'),
           ('transfers', 'FAILED', NULL, 'FAILED', 'transfer_failed', 'failed'),
           ('transfers', 'RETURNED', NULL, 'RETURNED', 'transfer_returned', 'reversed'),
           ('bill_payments', 'paid', NULL, 'paid', 'bill_paid', 'settled'),
           ('bill_payments', 'scheduled', NULL, 'scheduled', 'bill_scheduled', 'pending'),
           ('bill_payments', 'failed', NULL, 'failed', 'bill_failed', 'failed')
),
texts AS (
    SELECT cells.*, payment_type, counterparty_type, step, event_type, status,
        CASE WHEN source_squad = 'transfers'
            THEN replace(regexp_extract(amount_text, '^[A-Z]{{3}}{_WHITESPACE_PATTERN}+([0-9,]+(\.[0-9]+)?)$', 1), ',', '')
            ELSE regexp_extract(amount_text, '^[+-]?[0-9]*\.?[0-9]*$') END AS number,
        if(source_squad = 'transfers', left(amount_text, 3), currency_text) AS currency,
        if(source_squad = 'cards', replace(lower(party), ' ', '_'), party) AS counterparty_id,
        CASE decline_code WHEN '51' THEN 'Insufficient funds' WHEN '05' THEN 'Do not honor'
            WHEN '14' THEN 'Invalid card' END AS status_reason,
        CASE WHEN source_squad = 'cards' THEN {_parse_iso_timestamp("start_text")}
            WHEN source_squad = 'transfers' THEN {_parse_dubai_timestamp("start_text")}
            WHEN regexp_full_match(start_text, '\d{{4}}-\d\d?-\d\d?') AND start_text >= '0001'
            THEN try_strptime(start_text, '%Y-%m-%d') END AS initiated_at,
        if(source_squad = 'transfers', {_parse_dubai_timestamp("end_text")}, {_parse_iso_timestamp("end_text")}) AS completed_at
    FROM cells
    LEFT JOIN kinds USING (source_squad)
    LEFT JOIN words ON words.squad = source_squad
        AND folded = if(source_squad = 'bill_payments', lower(word), upper(word))
        AND coalesce(if_ended = (end_text IS NOT NULL), true)
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(number, '[0-9]') THEN try_cast({to_minor_units("number")} AS BIGINT) END
            AS amount_minor,
        CASE currency WHEN 'USD' THEN 1000 WHEN 'AED' THEN 272 WHEN 'GBP' THEN 1270 END AS rate_per_mille,
        left(sha256(source_event_id), 16) AS correlation_id,
        left(sha256(source_event_id || '|' || step), 16) AS idempotency_key,
        coalesce(completed_at, initiated_at) AS event_timestamp
    FROM texts
),
faults AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'status'
            WHEN initiated_at IS NULL AND source_squad = 'bill_payments' THEN 'initiated_at'
            WHEN amount_minor IS NULL THEN 'amount_minor'
            WHEN initiated_at IS NULL THEN 'initiated_at'
            WHEN completed_at IS NULL AND end_text IS NOT NULL THEN 'completed_at' END AS unparsed,
        nullif(concat_ws(',',
            CASE WHEN source_event_id IS NULL THEN 'source_event_id' END,
            CASE WHEN amount_minor < 0 THEN 'amount_minor' END,
            CASE WHEN length(currency) IS DISTINCT FROM 3 THEN 'currency' END,
            CASE WHEN customer_id IS NULL THEN 'customer_id' END,
            CASE WHEN counterparty_id IS NULL THEN 'counterparty_id' END), '') AS broken,
        '00' || unhex(left(sha256(idempotency_key), 32))::BIT::VARCHAR AS id_bits
    FROM parsed
),
vetted AS (
    SELECT *,
        CASE WHEN payment_type IS NULL THEN 'unknown_squad' WHEN body IS NULL THEN 'unreadable'
            WHEN unparsed IS NOT NULL THEN 'parse' WHEN broken IS NOT NULL THEN 'rule' END AS error_kind,
        coalesce(unparsed, broken) AS bad_fields,
        array_to_string(list_transform(range(26), lambda digit:
            '0123456789ABCDEFGHJKMNPQRSTVWXYZ'[substr(id_bits, 5 * digit + 1, 5)::BIT::INT + 1]), '') AS event_id,
        try_cast(amount_minor::HUGEINT * rate_per_mille // 1000 AS BIGINT) AS amount_usd_minor,
        rate_per_mille / 1000 AS fx_rate,
        CASE WHEN rate_per_mille IS NOT NULL THEN {RUN_TIME_SQL} END AS fx_timestamp,
        event_timestamp::DATE AS event_date,
        {RUN_TIME_SQL} AS ingested_at, 'v2' AS schema_version, '0.2.0' AS pipeline_version
    FROM faults
),
accepted AS (SELECT * FROM vetted WHERE error_kind IS NULL)"""


VETTED_FEEDS_SQL = build_validation_ctes(
    """SELECT 'cards' AS source_squad, to_json(f)::VARCHAR AS raw_payload FROM card_feed f
    UNION ALL SELECT 'transfers', to_json(f)::VARCHAR FROM transfer_feed f
    UNION ALL SELECT 'bill_payments', to_json(f)::VARCHAR FROM bill_feed f"""
)


def build_customer_view_sql(events_table: str) -> str:
    """Build SQL that aggregates each customer's settled events by payment type and in total."""
    product_aggregates = ", ".join(
        f"""count(CASE WHEN payment_type = '{payment_type}' THEN 1 END) AS {prefix}_events,
        coalesce(sum(if(payment_type = '{payment_type}', amount_usd_minor, 0)), 0) / 100 AS {prefix}_volume_usd"""
        for payment_type, prefix in (
            ("card", "card"),
            ("transfer", "transfer"),
            ("bill_payment", "bill"),
        )
    )
    return f"""
SELECT customer_id, {product_aggregates}, count(*) AS total_events, sum(amount_usd_minor) / 100 AS total_volume_usd,
    count(DISTINCT payment_type) AS products_used
FROM {events_table} WHERE status = 'settled' GROUP BY customer_id"""
