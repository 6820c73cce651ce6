"""Normalise and validate squad feeds in a single pass, without a shuffle.

Each input row produces one output row with the stored event columns and three validation columns:

``error_kind``
    Null for a valid event. Otherwise ``unknown_squad``, ``header`` (invalid file header),
    ``unreadable`` (malformed CSV record or JSON object), ``parse`` (unparseable status, amount or
    timestamp) or ``rule`` (validation rule violation).
``bad_fields``
    The first unparseable field, or else a comma-separated list of all fields that violate a rule.
``error_text``
    A human-readable error message.

The functions support both batch and streaming DataFrames. Column expressions are cached per adapter
and registry, because there are hundreds of them and each takes several JVM calls to build.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    printf,
    sha2,
    size,
    split,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import StringType

from paycanon.adapters import SQUADS, Adapter, Registry, cell
from paycanon.adapters.base import CELLS, PARSED_FIELDS
from paycanon.errors import FeedError
from paycanon.functions.ids import short_hash, ulid
from paycanon.functions.json_text import EMPTY_OBJECT, decode_object, encode_object
from paycanon.functions.money import convert_currency
from paycanon.functions.text import lookup
from paycanon.functions.times import to_utc, utc_date
from paycanon.operators.validation import broken_rule
from paycanon.schema import (
    BAD_HEADER,
    CSV_CELLS,
    CSV_ERROR,
    JSON_COLUMNS,
    PIPELINE_VERSION,
    SCHEMA_VERSION,
    STORED_EVENT,
)

# USD exchange rates applied during ingestion. Other currencies get a null USD amount.
USD_RATES = {"USD": Decimal("1.0"), "AED": Decimal("0.272"), "GBP": Decimal("1.27")}

# Required fields computed by adapters, in schema order. The remaining envelope fields are derived
# from these and from constants, so they need no separate validation.
_CHECKED_FIELDS = (
    "source_event_id",
    "event_type",
    "amount_minor",
    "currency",
    "customer_id",
    "counterparty_id",
    "status",
    "initiated_at",
)

_VALIDATION_COLUMNS = ("error_kind", "bad_fields", "error_text")


def validate_feeds(
    feeds: Iterable[tuple[str, DataFrame]],
    run_time: datetime | None,
    registry: Registry = SQUADS,
) -> DataFrame:
    """Normalise and validate ``(squad, df)`` pairs of string-valued feeds. A squad may appear more than once.

    ``run_time`` becomes ``ingested_at``. For streaming, pass None to use each micro-batch's timestamp.

    Raises:
        FeedError: A feed is missing a column that its adapter requires.
    """
    normalised_dfs = [_normalise_feed(df, registry[squad]) for squad, df in feeds]
    return _validate_events(
        reduce(DataFrame.unionByName, normalised_dfs), run_time, registry
    )


def validate_json(
    df: DataFrame, run_time: datetime | None, registry: Registry = SQUADS
) -> DataFrame:
    """Normalise and validate the JSON in ``raw_payload`` using the adapter for each row's ``source_squad``.

    Missing keys, JSON nulls and empty strings are treated as null. Other columns of ``df`` pass through.
    """
    passthrough_cols = [
        name for name in df.columns if name not in ("source_squad", "raw_payload")
    ]
    normalised_df = df.withColumn(CELLS, _parse_json_cells()).withColumns(
        _json_adapter_columns(registry)
    )
    return _validate_events(normalised_df, run_time, registry, passthrough_cols)


def select_valid(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid rows in the stored event schema, followed by ``extra_cols``."""
    return validated_df.filter("error_kind IS NULL").selectExpr(
        *STORED_EVENT.names, *extra_cols
    )


def select_rejected(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return invalid rows in the quarantine schema, followed by ``extra_cols``."""
    return validated_df.filter("error_kind IS NOT NULL").selectExpr(
        "ingested_at AS run_ts",
        "source_squad AS squad",
        "source_event_id",
        *_VALIDATION_COLUMNS,
        "raw_payload AS raw_json",
        *extra_cols,
    )


def count_by_squad(validated_df: DataFrame) -> DataFrame:
    """Count ``valid`` and ``quarantined`` rows for each squad present in the input."""
    return validated_df.groupBy(col("source_squad").alias("squad")).agg(
        count_if(isnull("error_kind")).alias("valid"),
        count("error_kind").alias("quarantined"),
    )


def _normalise_feed(df: DataFrame, adapter: Adapter) -> DataFrame:
    prepared_df = (
        _from_csv(df, adapter) if CSV_CELLS in df.columns else _from_table(df, adapter)
    )
    return (
        prepared_df.withColumn("source_squad", lit(adapter.squad))
        .withColumns(_adapter_columns(adapter))
        .drop(CELLS)
    )


def _from_table(df: DataFrame, adapter: Adapter) -> DataFrame:
    if missing_cols := [name for name in adapter.required if name not in df.columns]:
        raise FeedError(
            f"the {adapter.squad} feed lacks required columns: {', '.join(missing_cols)}"
        )
    string_exprs = [
        f"if(string({name}) <> '', string({name}), NULL) AS {name}"
        for name in map(_quote_identifier, df.columns)
    ]
    cell_exprs = {
        name: (
            _quote_identifier(name)
            if name in df.columns
            else _missing_column_default(adapter, name)
        )
        for name in adapter.columns
    }
    return df.selectExpr(*string_exprs).select(
        encode_object(struct("*")).alias("raw_payload"),
        _parse_error(lit(False), ""),
        _cells_struct(cell_exprs),
    )


def _from_csv(df: DataFrame, adapter: Adapter) -> DataFrame:
    def get_cell_or_default(name: str) -> Column:
        has_column = map_contains_key(CSV_CELLS, name)
        return (
            when(has_column, col(CSV_CELLS)[name])
            .otherwise(F.expr(_missing_column_default(adapter, name)))
            .alias(name)
        )

    csv_error = col(CSV_ERROR)
    # Store a malformed line as raw text, so that a replay cannot mistake misaligned fields for a valid row.
    malformed_payload = struct(
        csv_error["line"].alias("_malformed_line"), csv_error["file"].alias("_file")
    )
    return df.select(
        when(csv_error.isNull(), encode_object(col(CSV_CELLS)))
        .otherwise(encode_object(malformed_payload))
        .alias("raw_payload"),
        csv_error.dropFields("line", "file").alias("unreadable"),
        struct(*map(get_cell_or_default, adapter.columns)).alias(CELLS),
    )


def _missing_column_default(adapter: Adapter, name: str) -> str:
    """Return the SQL default for a missing column: an empty string for metadata and details, otherwise null."""
    return "''" if name in adapter.metadata + adapter.details else "string(NULL)"


def _cells_struct(cell_exprs: Mapping[str, str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{expr} AS {_quote_identifier(name)}' for name, expr in cell_exprs.items())}) AS {CELLS}"
    )


def _parse_error(condition: Column, reason: str) -> Column:
    error = struct(lit("unreadable").alias("kind"), lit(reason).alias("reason"))
    return when(condition, error).alias("unreadable")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@cache
def _parse_json_cells() -> Column:
    return transform_values(
        decode_object("raw_payload"), lambda _, value: when(value != "", value)
    )


@cache
def _json_adapter_columns(registry: Registry) -> dict[str, Column]:
    squad = col("source_squad")
    adapter_cols = {
        name: coalesce(
            *(
                when(squad == adapter.squad, _adapter_columns(adapter)[name])
                for adapter in registry
            )
        )
        for name in ("draft", "counterparty_metadata", "payment_method_details")
    }
    return adapter_cols | {
        "unreadable": _parse_error(isnull(CELLS), "row is not a complete JSON object")
    }


@cache
def _adapter_columns(adapter: Adapter) -> dict[str, Column]:
    """Build the squad-specific column expressions, cast to a schema shared by all squads.

    The JSON columns are kept outside the ``draft`` struct, so that column pruning skips encoding them when unused.
    """
    draft = adapter.read()
    values = {field.name: getattr(draft, field.name) for field in fields(draft)}
    values |= {
        "payment_type": adapter.payment_type,
        "counterparty_type": adapter.counterparty_type,
    }
    for field in PARSED_FIELDS:
        values[f"{field}_text"] = (
            cell(adapter.parsed[field]) if field in adapter.parsed else None
        )
    field_types = {field.name: field.dataType for field in STORED_EVENT}
    typed_cols = [
        lit(value).cast(field_types.get(name, StringType())).alias(name)
        for name, value in values.items()
    ]
    return {
        "draft": struct(*typed_cols),
        "counterparty_metadata": _encode_json_column(adapter.metadata),
        "payment_method_details": _encode_json_column(adapter.details),
    }


def _encode_json_column(columns: Sequence[str]) -> Column:
    if not columns:
        return lit(EMPTY_OBJECT)
    return encode_object(struct(*(cell(name).alias(name) for name in columns)))


def _validate_events(
    normalised_df: DataFrame,
    run_time: datetime | None,
    registry: Registry,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    ingested_at = current_timestamp() if run_time is None else lit(to_utc(run_time))
    # Flatten the draft struct with a generator to block predicate pushdown. Otherwise Spark would
    # rewrite a downstream filter on the validation result into many copies of the parsing expressions.
    flattened_df = normalised_df.select(
        *passthrough_cols,
        *JSON_COLUMNS,
        "source_squad",
        "unreadable",
        ingested_at.alias("ingested_at"),
        inline(array("draft")),
    )
    validated_df = reduce(
        DataFrame.withColumns,
        (*_validation_steps(registry), *_envelope_steps()),
        flattened_df,
    )
    return validated_df.selectExpr(
        *STORED_EVENT.names, *_VALIDATION_COLUMNS, *passthrough_cols
    )


@cache
def _validation_steps(registry: Registry) -> tuple[dict[str, Column], ...]:
    violated_rules = {field: broken_rule(field, registry) for field in _CHECKED_FIELDS}
    check_cols = {
        "unparsed_field": coalesce(*map(_first_unparsed_field, registry)),
        "broken_fields": concat_ws(
            ",",
            *(when(rule.isNotNull(), name) for name, rule in violated_rules.items()),
        ),
        "broken_rules": concat_ws(",", *violated_rules.values()),
    }
    error_kind = F.expr("""CASE WHEN payment_type IS NULL THEN 'unknown_squad'
                WHEN unreadable IS NOT NULL THEN unreadable.kind
                WHEN unparsed_field IS NOT NULL THEN 'parse'
                WHEN broken_fields <> '' THEN 'rule' END""")
    messages = {
        "unknown_squad": format_string("unknown squad: '%s'", "source_squad"),
        BAD_HEADER: col("unreadable.reason"),
        "unreadable": col("unreadable.reason"),
        "parse": _parse_error_message(),
        "rule": _validation_error_message(),
    }
    error_detail_cols = {
        "bad_fields": F.expr(
            "CASE error_kind WHEN 'parse' THEN unparsed_field WHEN 'rule' THEN broken_fields END"
        ),
        "error_text": coalesce(
            *(
                when(col("error_kind") == name, message)
                for name, message in messages.items()
            )
        ),
    }
    return check_cols, {"error_kind": error_kind}, error_detail_cols


def _first_unparsed_field(adapter: Adapter) -> Column:
    case_expr = when(col("source_squad") != adapter.squad, None)
    for field in adapter.parsed:
        parse_failed = isnull(field)
        if field == "completed_at":
            parse_failed &= isnotnull("completed_at_text")
        case_expr = case_expr.when(parse_failed, field)
    return case_expr


def _parse_error_message() -> Column:
    field = col("unparsed_field")
    raw_value = coalesce(
        *(when(field == name, col(f"{name}_text")) for name in PARSED_FIELDS), lit("")
    )
    templates = {
        "status": "unknown %s status: '%s'",
        "amount_minor": "unparseable %s amount: '%s'",
        "initiated_at": "unparseable %s start time: '%s'",
        "completed_at": "unparseable %s completion time: '%s'",
    }
    return printf(lookup(templates, field), "source_squad", raw_value)


def _validation_error_message() -> Column:
    """Format the error count, invalid fields and violated rules. Quarantine reports group by the first line."""
    error_count = size(split("broken_fields", ","))
    return format_string(
        "%d validation error%s for Event\nfields: %s\nrules: %s",
        error_count,
        when(error_count > 1, "s").otherwise(""),
        "broken_fields",
        "broken_rules",
    )


@cache
def _envelope_steps() -> tuple[dict[str, Column], ...]:
    """Build the envelope columns common to all squads. Each step depends on the preceding ones."""
    return (
        {
            "schema_version": lit(SCHEMA_VERSION),
            "pipeline_version": lit(PIPELINE_VERSION),
            "correlation_id": short_hash("source_event_id"),
            "idempotency_key": short_hash(concat_ws("|", "source_event_id", "step")),
            "usd_rate": lookup(USD_RATES, col("currency")),
            "event_timestamp": coalesce("completed_at", "initiated_at"),
        },
        {
            "event_id": ulid(sha2("idempotency_key", 256)),
            "amount_usd_minor": convert_currency("amount_minor", "usd_rate"),
            "fx_rate": col("usd_rate").cast("double"),
            "fx_timestamp": when(isnotnull("usd_rate"), col("ingested_at")),
            "event_date": utc_date("event_timestamp"),
        },
    )
