"""Source tables: declared schemas, validated reads and size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns each source must carry and the type they are read as.  Columns a
# file carries beyond these are ignored (and pruned from the scan).
TABLE_SCHEMAS = {
    "claim_records": (
        "registry_record_id BIGINT, registry_id BIGINT, registry_record_date DATE, "
        "holding_id BIGINT, holding_name STRING, company_id BIGINT, patient_id BIGINT, "
        "clinic_legal_id BIGINT, clinic_legal_title STRING, pricelist_id BIGINT, "
        "service_type_id INT, service_type STRING, program_region STRING, "
        "accounting_type STRING, contract_type STRING, "
        "registry_record_total_price DECIMAL(18,2), "
        "registry_record_total_price_without_franchise DECIMAL(18,2), "
        "registry_record_total_price_after_expertise DECIMAL(18,2), "
        "registry_record_total_price_without_franchise_after_expertise DECIMAL(18,2)"
    ),
    "registry_batches": (
        "id BIGINT, recieved_date DATE, created_at TIMESTAMP_NTZ, is_finished_at TIMESTAMP_NTZ"
    ),
    "patient_cards": "id BIGINT, address STRING, birth_date DATE, priority INT",
    "service_links": "registry_record_id BIGINT, medical_service_id BIGINT",
    "employer_companies": "id BIGINT, real_address STRING",
    "holding_profiles": (
        "id BIGINT, name STRING, exclude_from_all BOOLEAN, partnership BOOLEAN, "
        "gwp_holding_size_cluster STRING"
    ),
    "clinic_sites": "id BIGINT, legal_id BIGINT, city_id BIGINT",
    "geo_cities": "id BIGINT, region_id BIGINT",
    "geo_regions": "id BIGINT, title STRING, group_title STRING",
    "pricelist_groups": "clinic_legal_id BIGINT, pricelist_id BIGINT, calculator_group_uuid STRING",
    "group_clusters": "calculator_group_uuid STRING, clinic_cluster_crm_title STRING",
    "service_nodes": "id BIGINT, path ARRAY<BIGINT>",
}

# Tables that grow with the claim volume.  They are never broadcast on a
# guess; joins against them shuffle (or AQE broadcasts them from measured
# runtime sizes).
GROWING_TABLES = ("claim_records", "registry_batches", "patient_cards", "service_links")

LOOKUP_TABLES = tuple(t for t in TABLE_SCHEMAS if t != "claim_records")

# The key each lookup is matched on by the claims (geo_regions by title).
LOOKUP_KEYS = {
    "registry_batches": ("id",),
    "patient_cards": ("id",),
    "service_links": ("registry_record_id",),
    "employer_companies": ("id",),
    "holding_profiles": ("id",),
    "clinic_sites": ("id",),
    "geo_cities": ("id",),
    "geo_regions": ("title",),
    "pricelist_groups": ("clinic_legal_id", "pricelist_id"),
    "group_clusters": ("calculator_group_uuid",),
    "service_nodes": ("id",),
}


class MissingColumnError(ValueError):
    """A source table lacks a column the jobs need."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source with its declared schema.

    The file's own schema is checked first, so a missing column fails loudly
    instead of turning into silent NULLs; the declared columns are then cast
    to their declared types (a no-op Catalyst removes when they already
    match).  Only declared columns are selected, so the scan reads nothing
    else.
    """
    df = spark.read.parquet(path)
    schema = schema_of(name)
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnError(f"{name} at {path} lacks columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Sources:
    """The twelve claim-cost sources under one folder (``<root>/<name>.parquet``).

    Individual paths may be overridden, e.g. to feed a new batch of claims.
    DataFrames are created lazily and reused, and lookup sizes are read from
    file-system metadata at most once, to decide whether a lookup may be
    broadcast.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, overrides: dict | None = None,
                 frames: dict | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self._frames = dict(frames or {})
        self._given = set(self._frames)
        self._sizes: dict[str, int] = {}

    def path(self, name: str) -> str:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise ValueError(f"no location for source {name}")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def current(self, name: str) -> DataFrame:
        """The table as it is now, files added or replaced since it was first read included."""
        return self._frames[name] if name in self._given else read_table(self.spark, self.path(name), name)

    def with_frame(self, name: str, df: DataFrame) -> "Sources":
        """A copy whose ``name`` is the given DataFrame (e.g. a subset of claims)."""
        given = {key: frame for key, frame in self._frames.items() if key in self._given}
        other = Sources(self.spark, self.root, self.overrides, given | {name: df})
        other._frames = self._frames | other._frames
        other._sizes = {k: v for k, v in self._sizes.items() if k != name}
        return other

    def has_frames(self) -> bool:
        """Whether any table was given as a DataFrame instead of a location."""
        return bool(self._given)

    def stored_bytes(self, name: str) -> int | None:
        """On-disk size of a source, from file-system metadata only (no Spark job).

        None for a source given as a DataFrame rather than a location.
        """
        if name in self._given:
            return None
        if name not in self._sizes:
            try:
                jvm = self.spark.sparkContext._jvm
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                self._sizes[name] = int(fs.getContentSummary(path).getLength())
            except Exception:
                # No file-system metadata from this client: treat the size as unknown.
                return None
        return self._sizes[name]

    def bounded(self, *names: str, limit: int) -> bool:
        """True when every named table is a fixed-size lookup of at most ``limit`` bytes on disk.

        Tables that grow with the claims are never called bounded, whatever
        their current size.
        """
        for name in names:
            if name in GROWING_TABLES:
                return False
            size = self.stored_bytes(name)
            if size is None or size > limit:
                return False
        return True
