"""Definitions and storage layouts of the tables under a warehouse root directory."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, try_parse_json

from logvitals.functions import clock
from logvitals.sources import schemas
from logvitals.sources.journal import Journal
from logvitals.sources.scratch import glob_paths, new_scratch_path
from logvitals.sources.table import Table


class Bronze(Journal):
    """Raw deliveries appended by ingest jobs, combined with those loaded by the last full build."""

    @property
    def loaded(self) -> Table:
        """Deliveries loaded by the last full build. They are already processed, so :meth:`stream` excludes them."""
        return Table(
            self.spark,
            f"{self.path}_loaded",
            self.schema,
            self.time_column,
            self.period,
        )

    def exists(self) -> bool:
        return super().exists() or self.loaded.exists()

    def read_with_origin(self, *conditions: Column) -> DataFrame:
        loaded = self.loaded.read(*conditions).withColumn("origin", lit("build"))
        return (
            loaded.union(super().read_with_origin(*conditions))
            if super().exists()
            else loaded
        )


class Warehouse:
    """The medallion layers, from Bronze to Serving, and the auxiliary tables that jobs maintain."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        gold_layout = {
            "key": schemas.GOLD_KEY,
            "time_column": "minute_bucket",
            "sort_by": schemas.GOLD_KEY,
        }
        event_layout = {"key": ("event_id",), "is_large": True}

        def hourly_layout(time_column: str) -> dict:
            return {
                "time_column": time_column,
                "period": clock.HOUR,
                "sort_by": (time_column,),
            }

        self.bronze = Bronze(
            spark, self.location("bronze"), schemas.DELIVERIES, time_column="landed_at"
        )
        quarantine_schema = f"{schemas.DELIVERIES}, reason string, origin string"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, time_column="landed_at"
        )
        released_schema = f"{schemas.DELIVERIES}, former_reason string, event_id string, {schemas.EVENT_BODY}"
        self.released = self.journal("released", released_schema)
        # Each event also stores a digest of its retained payload, to detect ties, and its change sequence number.
        silver_schema = f"{schemas.SILVER}, payload_digest bigint, change_seq bigint"
        self.silver = self.table(
            "silver", silver_schema, **event_layout, **hourly_layout("event_ts")
        )
        self.gold = self.table("gold", schemas.GOLD, **gold_layout)
        self.serving = self.table(
            "serving", schemas.GOLD, cluster_by="service", **gold_layout
        )

        # The latest change per event, including deletes: as streamed, and as merged into Silver.
        self.latest_changes = self.table(
            "latest_changes",
            schemas.EVENT_CHANGES,
            **event_layout,
            **hourly_layout("changed_at"),
        )
        self.merged_changes = self.table(
            "merged_changes",
            schemas.EVENT_CHANGES,
            **event_layout,
            **hourly_layout("changed_at"),
        )
        self.rejected_changes = self.journal("rejected_changes", schemas.EVENT_CHANGES)
        self.rejected_lines = self.journal(
            "rejected_lines", "line string, source_file string"
        )

        broker_schema = (
            "topic string, partition_id bigint, record_offset bigint, schema_id bigint, "
            "appended_at timestamp, landed_at timestamp"
        )
        dead_letter_schema = (
            f"{broker_schema}, outcome string, record_key binary, record_value binary"
        )
        self.broker_bronze = self.journal(
            "broker_bronze",
            f"{broker_schema}, raw_payload string",
            **hourly_layout("appended_at"),
        )
        self.broker_dead_letters = self.journal(
            "broker_dead_letters", dead_letter_schema, **hourly_layout("appended_at")
        )

        alert_schema = "service string, minute_bucket timestamp"
        self.alert_outbox = self.journal(
            "alert_outbox",
            f"{alert_schema}, notification string, opened_minute timestamp, error_rate double",
        )
        self.alert_standing = self.table(
            "alert_standing",
            f"{alert_schema}, opened_minute timestamp, error_rate double",
        )
        self.failure_pairs = self.journal(
            "failure_pairs",
            "trace_id string, caller_event_id string, caller_service string, "
            "callee_event_id string, callee_service string",
            cluster_by="trace_id",
            sort_by=("trace_id",),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared checkpoint directory, for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def location(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str, **layout) -> Table:
        """Return a mutable table under the warehouse root."""
        return Table(self.spark, self.location(name), schema, **layout)

    def journal(self, name: str, schema: str, **layout) -> Journal:
        """Return an append-only table under the warehouse root."""
        return Journal(self.spark, self.location(name), schema, **layout)

    def tables(self) -> dict[str, Table | Journal]:
        """Return the medallion and auxiliary tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table | Journal)
        }

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report, replacing any previous version, and return the stored rows."""
        table = self.table(
            name, ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        )
        table.replace(df)
        return table.read()

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a published report."""
        return Table(self.spark, self.location(name), schema="").last_replacement()

    def create_views(self) -> None:
        """Register temporary views over the current rows of every table, report and finalized stream output.

        The Bronze view also exposes each payload as a variant, for paths such as ``payload:service::string``.
        """
        views = {name: table.read() for name, table in self.tables().items()}
        views["bronze"] = views["bronze"].withColumn(
            "payload", try_parse_json("raw_payload")
        )
        for name in self._folders_with("_commits/*.replace.*") - {
            *views,
            "bronze_loaded",
        }:
            views[name] = self.report(name)
        for name in self._folders_with("_spark_metadata") & self._folders_with(
            "*.parquet"
        ):
            views[name] = self.spark.read.parquet(self.location(name))
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _folders_with(self, pattern: str) -> set[str]:
        paths = glob_paths(self.spark, f"{self.root}/*/{pattern}")
        return {
            name
            for path in paths
            if re.fullmatch(r"\w+", name := path.split("/")[-2 - pattern.count("/")])
        }
