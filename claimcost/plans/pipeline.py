"""The staged claim-cost pipeline: cube, rolling series, plans and report dataset.

Each stage is stored as a Parquet table under one run folder and read back
by the stages after it, so every stage starts from a short lineage.  The run
folder is named after the snapshot date and a fingerprint of the input files
(names, sizes, modification times), so:

* running again with the same inputs and ``as_of`` reuses the finished
  stages and yields the same tables;
* a run stopped part-way resumes at the first stage without a completed
  write (Spark's committer marks a table complete only once it is fully
  written);
* new inputs, another ``as_of`` or changed code get a fresh run folder, and so
  does every run over tables given as DataFrames, whose content has no name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimcost.config import DEFAULT_RULES, Rules, to_date
from claimcost.operators.claims import cube_by_month
from claimcost.operators.dataset import monitor_dataset
from claimcost.operators.forecast import plan, plan_name
from claimcost.operators.rolling import rolling_all, rolling_timely
from claimcost.sources import store
from claimcost.sources.tables import TABLE_SCHEMAS, Sources

CALENDAR_PLAN_START = dt.date(2022, 1, 1)
MIDYEAR_PLAN_START = dt.date(2022, 7, 1)


class Pipeline:
    """Lazily built, stored stages of one run over one set of sources."""

    def __init__(self, spark: SparkSession, source_dir: str | None, as_of, store_dir: str | None = None,
                 rules: Rules = DEFAULT_RULES, sources: Sources | None = None, run_name: str | None = None,
                 rebuild: tuple = ()):
        if as_of is None:
            raise ValueError("as_of is required")
        self.spark = spark
        self.as_of = to_date(as_of)
        self.rules = rules
        self.src = sources if sources is not None else Sources(spark, source_dir)
        root = store.store_root(spark, store_dir)
        if run_name is None:
            paths = [self.src.path(t) for t in TABLE_SCHEMAS]
            run_name = store.fingerprint(spark, paths, {"as_of": self.as_of.isoformat(), "rules": repr(rules)},
                                         given=self.src.has_frames())
        self.run_dir = f"{root}/claimcost/run-{self.as_of.isoformat()}-{run_name}"
        self.completed: list[str] = []
        # Stages to write again even if a complete copy is stored.
        self.rebuild = set(rebuild)

    def path(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def stage(self, name: str, build, partition_by=(), schema: StructType | None = None,
              rebalance: bool = True) -> DataFrame:
        """Read the stored stage if complete; otherwise build, store and read it."""
        path = None if name in self.rebuild else store.latest_build(self.spark, self.path(name))
        if path is None:
            # A new folder each time: tables read from an earlier build stay readable.
            path = store.new_build(self.path(name))
            self.rebuild.discard(name)
            df = build()
            schema = df.schema
            store.write_table(df, path, partition_by, rebalance=rebalance)
            self.completed.append(name)
            return self._read(path, schema)
        return self._read(path, schema)

    def _read(self, path: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    # -- stages ---------------------------------------------------------------
    def cube(self) -> DataFrame:
        return self.stage("loss_cube", lambda: cube_by_month(self.src, self.as_of, self.rules),
                          partition_by=("registry_month",), schema=cube_schema(), rebalance=False)

    def rolling_timely(self) -> DataFrame:
        # Not partitioned by report month: a cube row's up to twelve series rows
        # then lie side by side in one file, where Parquet stores their equal
        # values once, and a task keeps one file open instead of one per month.
        return self.stage("rolling_timely", lambda: rolling_timely(self.cube(), self.as_of, self.rules), schema=series_schema())

    def rolling_all(self) -> DataFrame:
        return self.stage("rolling_all", lambda: rolling_all(self.cube(), self.as_of, self.rules), schema=series_schema())

    def plan(self, start, mode: str = "month_of_year") -> DataFrame:
        name = plan_name(start) + ("" if mode == "month_of_year" else f"_{mode}")
        return self.stage(name, lambda: plan(self.cube(), start, mode, self.rules), schema=plan_schema())

    def dataset(self) -> DataFrame:
        def build():
            plans = {plan_name(s): self.plan(s) for s in (CALENDAR_PLAN_START, MIDYEAR_PLAN_START)}
            return monitor_dataset(self.rolling_timely(), self.rolling_all(), plans)
        # A dashboard reading one series reads only its folder.  Rows keep the
        # order of the series, which stores repeated values once.
        return self.stage("report_dataset", build, partition_by=("series_type",),
                          schema=dataset_schema(), rebalance=False)

    def refresh(self) -> DataFrame:
        """Build (or resume) every stage and return the report dataset."""
        self.cube()
        self.rolling_timely()
        self.rolling_all()
        self.plan(CALENDAR_PLAN_START)
        self.plan(MIDYEAR_PLAN_START)
        return self.dataset()


def cube_schema() -> StructType:
    return StructType.fromDDL(
        "holding_id BIGINT, holding_name STRING, gwp_holding_size_cluster STRING, region INT, "
        "price_category STRING, service_type_id INT, service_type STRING, patient_id BIGINT, "
        "clinic_legal_id BIGINT, clinic_legal_title STRING, registry_month DATE, "
        "registry_finalized_date DATE, priority INT, patient_age INT, services BIGINT, "
        "loss DECIMAL(28,2), loss_fr DECIMAL(28,2), loss_exp DECIMAL(28,2), loss_fr_exp DECIMAL(28,2)")


def series_schema() -> StructType:
    return StructType.fromDDL(
        "report_month DATE, holding_id BIGINT, holding_name STRING, gwp_holding_size_cluster STRING, "
        "region INT, price_category STRING, service_type_id INT, service_type STRING, "
        "clinic_legal_title STRING, priority INT, patient_age INT, patient_id BIGINT, clinic_legal_id BIGINT, "
        "loss DECIMAL(28,2), loss_fr DECIMAL(28,2), loss_exp DECIMAL(28,2), loss_fr_exp DECIMAL(28,2), "
        "patient_clinic_current_month STRING")


def plan_schema() -> StructType:
    return StructType.fromDDL(
        "report_month DATE, holding_id BIGINT, holding_name STRING, gwp_holding_size_cluster STRING, "
        "region INT, price_category STRING, service_type_id INT, service_type STRING, "
        "clinic_legal_title STRING, priority INT, patient_age INT, unique_patient_clinic_plan DOUBLE, "
        "clinic_legal_id BIGINT, loss_plan DOUBLE, loss_fr_plan DOUBLE, loss_exp_plan DOUBLE, "
        "loss_fr_exp_plan DOUBLE, patient_clinic_current_month STRING")


def dataset_schema() -> StructType:
    return StructType.fromDDL(
        "series_type STRING, report_month DATE, holding_id BIGINT, holding_name STRING, "
        "gwp_holding_size_cluster STRING, region INT, price_category STRING, service_type_id INT, "
        "service_type STRING, clinic_legal_title STRING, priority INT, patient_age INT, patient_id DOUBLE, "
        "clinic_legal_id BIGINT, loss DOUBLE, loss_fr DOUBLE, loss_exp DOUBLE, loss_fr_exp DOUBLE, "
        "patient_clinic_current_month STRING")

