"""Structured Streaming upkeep of the cube and the reports built on it.

Claim rows arrive as a stream (any order, any batch size, late rows for old
service months included); lookups are static tables.  Nothing is dropped for
lateness: a row for an old month updates that month's results.  This is why
no watermark is used: a watermark would discard exactly the late claims the
reports must keep.

Each micro-batch is handled in ``foreachBatch``:

1. the batch's rows are stored under the micro-batch id, and the service months
   that they or newly finalized registries affect are recomputed (:class:`CubeStore`);
2. each maintained report replaces only the months the batch can change:
   monthly totals and late-loss shares the affected service months, the
   rolling timely average bill the report months whose window covers one.

Progress lives in the stream's checkpoint.  A micro-batch replayed after a
failure carries the same id and rows, and every write replaces (never
appends) whole months, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcost.config import DEFAULT_RULES, Rules
from claimcost.functions.dates import lit_date, month_sequence
from claimcost.operators.claims import scoped_claims
from claimcost.operators.development import late_loss_share
from claimcost.operators.metrics import rolling_measures
from claimcost.operators.rolling import report_window
from claimcost.plans.upsert import CubeStore
from claimcost.sources import store
from claimcost.sources.tables import Sources, schema_of

REPORTS = ("monthly_totals", "late_loss_share", "rolling_timely")


def read_claim_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """Claim rows arriving as Parquet files in ``location``."""
    reader = spark.readStream.schema(schema_of("claim_records"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def monthly_claim_totals(scoped: DataFrame) -> DataFrame:
    """Per service month: scoped claim rows, distinct records and billed cost."""
    return scoped.groupBy("registry_month").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("registry_record_id").alias("records"),
        F.sum("registry_record_total_price").cast("decimal(38,2)").alias("loss"))


class ClaimStreamMaintainer:
    """Applies each micro-batch to the stored cube and the maintained reports."""

    def __init__(self, spark: SparkSession, sources: Sources, location: str, as_of,
                 reports=REPORTS, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.src = sources
        self.location = location.rstrip("/")
        self.checkpoint = f"{self.location}/_checkpoint"
        self.as_of = as_of
        self.reports = tuple(reports)
        self.rules = rules
        self.cubes = CubeStore(spark, sources, f"{self.location}/state", as_of, rules)

    def path(self, report: str) -> str:
        return f"{self.location}/{report}"

    def _delivery(self, batch_id: int) -> str:
        """Id of a micro-batch among those of all streams that ever fed this store.

        Batch numbers start again with every new checkpoint, so the id that
        Spark gives the stream in its checkpoint goes with them.
        """
        stream = json.loads(self.spark.read.text(f"{self.checkpoint}/metadata").first()["value"])["id"]
        return f"{stream}-{batch_id:012d}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch_key = self._delivery(batch_id)
        if self.reports == ("monthly_totals",):  # needs no cube
            months = self.cubes.add(batch, batch_key)
        else:
            cube = self.cubes.merge(batch, batch_key)
            months = self.cubes.updated
        if "monthly_totals" in self.reports:
            scoped = scoped_claims(self.src, self.rules, claims=self.cubes.claims_in(months))
            store.write_table(monthly_claim_totals(scoped), self.path("monthly_totals"), ("registry_month",),
                              dynamic_partitions=True)
        if "late_loss_share" in self.reports:
            part = cube.join(F.broadcast(months), "registry_month", "left_semi")
            store.write_table(late_loss_share(part, self.rules), self.path("late_loss_share"),
                              ("registry_month",), dynamic_partitions=True)
        if "rolling_timely" in self.reports:
            self._update_rolling(cube, months)

    def _update_rolling(self, cube: DataFrame, months: DataFrame) -> None:
        first, last = report_window(self.as_of, self.rules)
        n = self.rules.window_months
        # Report months whose trailing window covers an affected service month.
        touched = (months.select(F.explode(month_sequence(F.col("registry_month"),
                                                          F.add_months(F.col("registry_month"), n - 1)))
                                 .alias("report_month"))
                   .where((F.col("report_month") >= lit_date(first)) & (F.col("report_month") <= lit_date(last)))
                   .distinct())
        # Service months those report months read.
        needed = touched.select(F.explode(month_sequence(F.add_months(F.col("report_month"), -(n - 1)),
                                                         F.col("report_month"))).alias("registry_month")).distinct()
        rows = cube.join(F.broadcast(needed), "registry_month", "left_semi")
        measures = (rolling_measures(rows, self.as_of, (), ("timely",), self.rules)
                    .join(F.broadcast(touched), "report_month", "left_semi")
                    .select("report_month", "loss", "pairs", "avg_bill"))
        store.write_table(measures, self.path("rolling_timely"), ("report_month",), dynamic_partitions=True)

    def run(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        """Start the stream; with ``available_now`` it stops once the current files are processed."""
        self.checkpoint = checkpoint or self.checkpoint
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self, report: str) -> DataFrame:
        if report == "cube":
            return self.cubes.cube()
        df = self.spark.read.parquet(self.path(report))
        order = {
            "monthly_totals": ["registry_month", "claim_rows", "records", "loss"],
            "late_loss_share": ["registry_month", "timely_loss", "late_loss", "open_loss", "late_share",
                                "timely_services", "late_services", "open_services"],
            "rolling_timely": ["report_month", "loss", "pairs", "avg_bill"],
        }[report]
        return df.select(*order)

