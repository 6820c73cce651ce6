"""Streaming views over change data capture (CDC) messages from the squads' databases.

Messages can be late, duplicated or out of order. They are ordered by ``change_id``, the position
in the squad's log, and messages with the same ``change_id`` are duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from paycanon.adapters import SQUADS, Registry
from paycanon.functions.numbers import percent
from paycanon.functions.times import utc_hour
from paycanon.operators import intake
from paycanon.operators.rejections import quarantine_level
from paycanon.operators.relational import deduplicate_by_key
from paycanon.schema import (
    CHANGE_MESSAGE,
    QUARANTINE_RECORD,
    STORED_EVENT,
    schema_to_ddl,
)
from paycanon.sources.keyed_table import KeyedTable
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.streaming.runtime import deduplicate_stream
from paycanon.streaming.views import StreamingView, RunningTotals

_IS_NOT_DELETE = "op <> 'd'"


def validate_changes(
    changes_df: DataFrame, run_time: datetime | None, registry: Registry
) -> DataFrame:
    """Validate the payloads of all non-delete messages, preserving ``change_id`` and ``changed_at``."""
    payloads_df = changes_df.filter(_IS_NOT_DELETE).selectExpr(
        "squad AS source_squad", "row_json AS raw_payload", "change_id", "changed_at"
    )
    return intake.validate_json(payloads_df, run_time, registry)


class SquadMirror(StreamingView):
    """An unvalidated replica of the squads' tables, with the latest version of each row.

    Deletes are stored as tombstones and filtered out on read, so an older message that arrives
    late cannot restore a deleted row.
    """

    keys = ("squad", "source_key")
    columns = schema_to_ddl(CHANGE_MESSAGE)
    version = "change_id"

    def follow(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(batch_df, self.keys, greatest=["change_id"])

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter(_IS_NOT_DELETE)
            .select(*self.keys, "change_id", "changed_at", "row_json")
        )


class ChangeEvents(StreamingView):
    """Canonical events built from change messages. Corrections are upserted by event ID.

    Invalid messages are deduplicated and written to the ``quarantine`` table, in the schema its reports expect.
    """

    keys = ("event_id",)
    columns = f"{schema_to_ddl(STORED_EVENT)}, change_id BIGINT"
    version = "change_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_time: datetime | None = None,
        registry: Registry = SQUADS,
    ) -> None:
        super().__init__(spark, folder)
        self.run_time = run_time
        self.registry = registry
        schema_ddl = f"change_id BIGINT, {schema_to_ddl(QUARANTINE_RECORD)}, error_kind STRING, bad_fields STRING"
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", StructType.fromDDL(schema_ddl), ["change_id"]
        )

    def follow(self, source_df: DataFrame) -> DataFrame:
        return validate_changes(source_df, self.run_time, self.registry)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(batch_df.sparkSession, "change-batch") as temp_path:
            validated_df = materialize(batch_df, f"{temp_path}/vetted")
            self.quarantine.upsert(
                deduplicate_by_key(
                    intake.select_rejected(validated_df, "change_id"), ["change_id"]
                ),
                batch_id,
            )
            events_df = intake.select_valid(validated_df, "change_id")
            self.table.upsert(
                deduplicate_by_key(events_df, self.keys, greatest=["change_id"]),
                batch_id,
            )


class QuarantineAlerts(RunningTotals):
    """Alerts for high change message rejection rates, per squad and UTC hour.

    The underlying table stores every hour. If enough valid messages arrive later, an hour's level
    returns to ``ok`` and its alert is cleared.
    """

    keys = ("squad", "hour_start")
    sums = ("messages", "rejected")
    columns = """squad STRING, hour_start TIMESTAMP, messages BIGINT, rejected BIGINT,
                 quarantine_rate_pct DOUBLE, level STRING"""

    def __init__(
        self, spark: SparkSession, folder: str, registry: Registry = SQUADS
    ) -> None:
        super().__init__(spark, folder)
        self.registry = registry

    def follow(self, source_df: DataFrame) -> DataFrame:
        validated_df = validate_changes(source_df, None, self.registry).select(
            "change_id",
            col("source_squad").alias("squad"),
            utc_hour("changed_at").alias("hour_start"),
            isnotnull("error_kind").cast("int").alias("rejected"),
        )
        return deduplicate_stream(validated_df, validated_df.columns).withColumn(
            "messages", lit(1)
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        alert_columns = {
            "quarantine_rate_pct": percent("rejected", "messages"),
            "level": quarantine_level("rejected", "messages"),
        }
        return super().changed_rows(batch_df).withColumns(alert_columns)

    def read(self) -> DataFrame:
        return super().read().filter("level <> 'ok'")
