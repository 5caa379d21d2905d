"""Keep a stored cube current as claim rows arrive, month by month.

The store holds four tables:

* ``claims``: every claim row received, partitioned by service month and by
  ``batch`` (the id of the delivery it came in);
* ``loss_cube``: the cube, partitioned by ``registry_month``;
* ``as_of``: the snapshot date that the cube was built for;
* ``registries``: the finalization month of every registry, as the cube has it.

Merging a batch writes its rows under its batch id, then recomputes the
cube for exactly the service months that batch touches (months with an
in-scope row of the batch), from the stored claims of those months only
(the month list is broadcast, so partition pruning skips every other month
of claims), and replaces only those cube partitions.  Registries that were finalized since the
last update move cost between finalization months; every update therefore
compares the registries with those stored and recomputes the service months of
the changed ones as well.  Re-merging the same
batch id overwrites the same rows, so a merge is idempotent, and a merge
that fails part-way is repaired by running it again: no month is left half
replaced, since each partition is swapped in only when the job commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from claimcost.config import DEFAULT_RULES, Rules, to_date
from claimcost.functions.dates import first_of_month
from claimcost.operators.claims import cube_by_month, enriched_claims, scoped_claims
from claimcost.operators.cube import CUBE_COLUMNS, loss_cube
from claimcost.operators.lookups import registry_finalization_months
from claimcost.operators.quality import partition_drift
from claimcost.plans.pipeline import cube_schema
from claimcost.sources import store
from claimcost.sources.tables import Sources, schema_of


class CubeStore:
    def __init__(self, spark: SparkSession, sources: Sources, location: str, as_of,
                 rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.sources = sources
        self.src = sources  # with the registries that the current update works with
        self.updated: DataFrame | None = None  # service months that the last update recomputed
        self.location = location.rstrip("/")
        self.as_of = to_date(as_of)
        self.rules = rules

    @property
    def claims_path(self) -> str:
        return f"{self.location}/claims"

    @property
    def cube_path(self) -> str:
        return f"{self.location}/loss_cube"

    @property
    def date_path(self) -> str:
        return f"{self.location}/as_of"

    @property
    def registries_path(self) -> str:
        return f"{self.location}/registries"

    def _stored_claims(self) -> DataFrame:
        schema = StructType(schema_of("claim_records").fields + [
            StructField("registry_month", DateType()), StructField("batch", StringType())])
        return self.spark.read.schema(schema).parquet(self.claims_path)

    def claims(self) -> DataFrame:
        """Every stored claim row, in the source layout."""
        return self._stored_claims().select(*schema_of("claim_records").fieldNames())

    def claims_in(self, months: DataFrame) -> DataFrame:
        """Stored claim rows of the given service months (other months' files are not read)."""
        return (self._stored_claims().join(F.broadcast(months), "registry_month", "left_semi")
                .select(*schema_of("claim_records").fieldNames()))

    def batch_rows(self, batch_id: str) -> DataFrame:
        return (self._stored_claims().where(F.col("batch") == str(batch_id))
                .select(*schema_of("claim_records").fieldNames()))

    def cube(self) -> DataFrame:
        return self.spark.read.schema(cube_schema()).parquet(self.cube_path).select(*CUBE_COLUMNS)

    def _write_batch(self, rows: DataFrame, batch_id: str, replace_all: bool) -> None:
        tagged = rows.select(*schema_of("claim_records").fieldNames(),
                             first_of_month(F.col("registry_record_date")).alias("registry_month"),
                             F.lit(str(batch_id)).alias("batch"))
        # Whole claim rows are too heavy to be moved for the sake of fewer files.
        store.write_table(tagged, self.claims_path, ("registry_month", "batch"),
                          dynamic_partitions=not replace_all, rebalance=False)

    def _write_cube(self, claims: DataFrame, dynamic_partitions: bool = True) -> None:
        store.write_table(cube_by_month(self.src, self.as_of, self.rules, claims), self.cube_path, ("registry_month",),
                          dynamic_partitions=dynamic_partitions, rebalance=False)

    def initialize(self, claims: DataFrame, batch_id: str = "initial") -> DataFrame:
        """Store ``claims`` as the only batch and the full cube built from them."""
        self._write_batch(claims, batch_id, replace_all=True)
        self._store_date(None)
        state = self._new_registry_state()
        self._write_cube(self.claims(), dynamic_partitions=False)
        self._accept_registry_state(state)
        self._store_date(self.as_of)
        return self.cube()

    def affected_months(self, batch: DataFrame) -> DataFrame:
        """Service months with an in-scope row in ``batch`` (bounded by the calendar)."""
        return scoped_claims(self.src, self.rules, claims=batch).select("registry_month").distinct()

    def add(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Store a batch of claim rows; returns the service months it touches."""
        self._write_batch(batch, batch_id, replace_all=False)
        return self.affected_months(self.batch_rows(batch_id))

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch of claim rows and recompute the service months it touches.

        Age bands depend on the snapshot date: where it differs from that of
        the stored cube, every month is recomputed.
        """
        return self._update(self.add(batch, batch_id))

    def refresh_finalizations(self) -> DataFrame:
        """Recompute the service months whose registries have another finalization month than the cube has.

        Registries may be added and change, but not disappear.  A second run
        finds no difference and leaves the cube alone; a run that failed is
        made good by the next, since the new state is accepted last.
        """
        return self._update(None)

    def _update(self, months: DataFrame | None) -> DataFrame:
        state = self._new_registry_state()
        changed = self._months_of_changed_registries(state)
        months = changed if months is None else months.unionByName(changed).distinct()
        if self._stored_date() == self.as_of:
            # The calendar bounds their number.
            self.updated = self.spark.createDataFrame(months.collect(), "registry_month date")
            if self.updated.head(1):
                self._write_cube(self.claims_in(self.updated))
        else:
            self._store_date(None)  # an interrupted rebuild is made good by the next merge, whatever its date
            self._write_cube(self.claims())
            self._store_date(self.as_of)
            self.updated = self.cube().select("registry_month").distinct()
        self._accept_registry_state(state)
        return self.cube()

    # The registries as they are now are written first and read from there, so that the months found, the cube
    # built and the state accepted agree even while the table goes on changing.
    def _new_registry_state(self) -> str:
        path = store.new_build(f"{self.registries_path}/seen")
        store.write_table(self.sources.current("registry_batches"), path)
        self.src = self.sources.with_frame("registry_batches", self.spark.read.schema(schema_of("registry_batches")).parquet(path))
        return path

    def _accept_registry_state(self, state: str) -> None:
        accepted = self.spark.createDataFrame([(state,)], "state string")
        store.write_table(accepted, store.new_build(f"{self.registries_path}/accepted"))

    def _months_of_changed_registries(self, state: str) -> DataFrame:
        """Service months with an in-scope claim of a registry whose finalization month moved."""
        read = self.spark.read.schema(schema_of("registry_batches"))
        now = registry_finalization_months(read.parquet(state))
        accepted = store.latest_build(self.spark, f"{self.registries_path}/accepted")
        before = read.parquet(self.spark.read.parquet(accepted).first()["state"]) if accepted else read.parquet(state).limit(0)
        old = registry_finalization_months(before).select("registry_id", F.col("registry_finalized_date").alias("_old"),
                                                          F.lit(True).alias("_known"))
        moved = now.join(old, "registry_id", "left").where(
            F.col("_known").isNull() | ~F.col("registry_finalized_date").eqNullSafe(F.col("_old"))).select("registry_id")
        return self.affected_months(self.claims().join(moved, "registry_id", "left_semi"))

    def audit(self) -> DataFrame:
        """Per service month, how the stored cube differs from one built now from the source tables; changes nothing."""
        return partition_drift(self.cube(), loss_cube(enriched_claims(self.sources, self.as_of, self.rules)))

    def _stored_date(self) -> dt.date | None:
        """The snapshot date of the stored cube, None while it is not known to have one."""
        if not store.is_complete(self.spark, self.date_path):
            return None
        return self.spark.read.schema("as_of date").parquet(self.date_path).first()["as_of"]

    def _store_date(self, date: dt.date | None) -> None:
        store.write_table(self.spark.range(1).select(F.lit(date).cast("date").alias("as_of")), self.date_path)
