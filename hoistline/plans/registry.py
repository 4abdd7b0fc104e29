"""Jobs over the device registry: licences joined to installed devices,
address reconciliation, and joins of the registry with event tables.

Device tables are joined on ``device_id``. A NULL key matches nothing.
Where an event table is joined to the registry only to be counted, the events
are counted per device first, so the join sees one row per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoistline.operators import profiling, relational, windows
from hoistline.session import run_dir
from hoistline.sources.tables import load_table

LICENCE_COLUMNS = ["device_id", "location", "licence_status", "licence_expiry",
                   "holder_address", "billing_address"]
INSTALLED_COLUMNS = ["device_id", "location_of_device", "device_status", "device_type",
                     "owner_address"]
INSPECTION_COLUMNS = ["inspection_id", "device_id", "inspection_date", "inspection_type",
                      "inspection_outcome"]
ALTERATION_COLUMNS = ["request_id", "device_id", "alteration_type", "request_status",
                      "submitted_on"]

# Status values compared exactly: case and spacing matter.
ACTIVE_LICENCE = "ACTIVE"
ACTIVE_DEVICE = "Active"
# The device types the reconciled registry keeps.
ELEVATOR_TYPES = ("Passenger Elevator", "Freight Elevator", "LULA Elevator")

REGISTRY_COLUMNS = LICENCE_COLUMNS + INSTALLED_COLUMNS[1:]


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "licences").select(*LICENCE_COLUMNS)


def installed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "installed_devices").select(*INSTALLED_COLUMNS)


def active_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active licences inner-joined to every installed-device row."""
    active = relational.filter_equals(licences(spark, data_dir), "licence_status", ACTIVE_LICENCE)
    return relational.merge_inner(active, installed(spark, data_dir), "device_id") \
        .select(*REGISTRY_COLUMNS)


def licence_installed_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and installed devices, full outer join on the device key."""
    return relational.merge_outer(licences(spark, data_dir), installed(spark, data_dir),
                                  "device_id").select(*REGISTRY_COLUMNS)


def location_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-licence join rows whose two device addresses differ."""
    rows = relational.column_mismatch(active_installed(spark, data_dir), "location",
                                      "location_of_device")
    return rows.select("device_id", "location", "location_of_device", "owner_address",
                       "holder_address", "billing_address")


def location_mismatch_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active-licence join rows whose addresses differ."""
    return profiling.mismatch_percent(active_installed(spark, data_dir), "location",
                                      "location_of_device")


def address_conflict_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose addresses differ on the street number or lack one."""
    return relational.conflicting_keys(active_installed(spark, data_dir), "device_id",
                                       "location", "location_of_device")


def registry_before_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active licences joined to installed devices, conflicting devices
    removed (looking at every status and type), active devices only."""
    joined = active_installed(spark, data_dir)
    kept = relational.reconcile_by_token(joined, "device_id", "location", "location_of_device")
    return relational.filter_equals(kept, "device_status", ACTIVE_DEVICE)


def reconciled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_in(registry_before_type_filter(spark, data_dir), "device_type",
                                ELEVATOR_TYPES)


def reconciled_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciled registry: active licences joined to installed devices,
    address conflicts dropped, active elevators of three types. Written to
    the working folder and returned from there."""
    path = run_dir(spark, "reconciled_registry")
    reconciled_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def registry_device_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per device type before the type filter."""
    return (registry_before_type_filter(spark, data_dir).filter(F.col("device_type").isNotNull())
            .groupBy("device_type").agg(F.count("*").alias("row_count")))


def alteration_busy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows merged with alterations, for (device, installed
    location) groups of more than five rows.

    The size of a merged group is its registry rows times the device's
    alterations, or its registry rows if there are none. So the groups are
    sized by counting each side, without the merged rows.
    """
    keys = ["device_id", "location_of_device"]
    alterations = load_table(spark, data_dir, "alterations").select(*ALTERATION_COLUMNS)
    registry = reconciled_registry(spark, data_dir)
    requests = alterations.groupBy("device_id").agg(F.count("*").alias("requests"))
    sizes = (registry.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("rows"))
             .join(requests, "device_id", "left")
             .select(*keys, (F.col("rows") * F.coalesce("requests", F.lit(1))).alias("size")))
    merged = relational.merge_outer_skewed(registry, alterations, "device_id")
    busy = windows.filter_large_groups(merged, keys, 5, sizes)
    return busy.select(*REGISTRY_COLUMNS, *ALTERATION_COLUMNS[:1], *ALTERATION_COLUMNS[2:])


def alteration_busy_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per busy device and installed location, the filled values of every
    other column of its merged alteration rows."""
    keys = ["device_id", "location_of_device"]
    busy = alteration_busy_devices(spark, data_dir)
    return busy.groupBy(*keys).agg(*[F.count(c).alias(c) for c in busy.columns if c not in keys])


def alteration_requests_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alteration requests of every registry device, in all and by status."""
    by_status = (load_table(spark, data_dir, "alterations").filter(F.col("device_id").isNotNull())
                 .groupBy("device_id", "request_status").agg(F.count("*").alias("n")))
    entry = F.when(F.col("request_status").isNotNull(), F.struct("request_status", "n"))
    requests = by_status.groupBy("device_id").agg(
        F.sum("n").alias("requests"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("status_counts"))
    return (reconciled_rows(spark, data_dir).select("device_id").distinct()
            .join(requests, "device_id", "left")
            .select("device_id", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("status_counts", F.create_map().cast("map<string,bigint>")).alias("status_counts")))


def licence_status_device_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices of each installed type by licence: active, another status, none."""
    active = F.coalesce(F.col("licence_status") == "ACTIVE", F.lit(False))
    licensed = (load_table(spark, data_dir, "licences").filter(F.col("device_id").isNotNull())
                .groupBy("device_id").agg(F.max(active).alias("active")))
    devices = (load_table(spark, data_dir, "installed_devices").filter(F.col("device_type").isNotNull())
               .select("device_type", "device_id").distinct())
    return (devices.join(licensed, "device_id", "left").groupBy("device_type").agg(
        F.count_if("active").alias("active_devices"),
        F.count_if(~F.col("active")).alias("other_devices"),
        F.count_if(F.col("active").isNull() & F.col("device_id").isNotNull()).alias("unlicensed_devices")))


def inspections_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average joined inspection rows per registry device, where a
    never-inspected device counts as one row, and real inspections per device.

    Equal to counting the left join of registry rows to inspections, but the
    inspections are counted per device first (a partial aggregate), so the
    join never sees a hot device's rows.
    """
    per_device = (load_table(spark, data_dir, "inspections").filter(F.col("device_id").isNotNull())
                  .groupBy("device_id").agg(F.count("*").alias("_hl_n")))
    registry = reconciled_rows(spark, data_dir).select("device_id")
    joined = registry.join(per_device, "device_id", "left")
    n = F.coalesce(F.col("_hl_n"), F.lit(0))
    stats = joined.agg(
        F.coalesce(F.sum(F.greatest(n, F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.count_distinct("device_id").alias("devices"),
        F.sum(n).alias("_hl_events"))
    return stats.select(
        "joined_rows", "devices",
        F.try_divide(F.col("joined_rows").cast("double"), F.col("devices")).alias("avg_rows_per_device"),
        F.try_divide(F.col("_hl_events").cast("double"), F.col("devices")).alias("avg_inspections_per_device"))


def registry_inspection_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections x licences x installed devices on the device key.

    The two registry tables are joined first, so the large inspection table
    is shuffled once, salted so that a hot device's rows spread over tasks.
    """
    registry = relational.merge_inner(licences(spark, data_dir), installed(spark, data_dir),
                                      "device_id")
    insp = load_table(spark, data_dir, "inspections").select(*INSPECTION_COLUMNS)
    joined = relational.salted_join(insp, registry, "device_id", "inner",
                                    spread=F.xxhash64("inspection_id"))
    return joined.select("device_id", *[c for c in INSPECTION_COLUMNS if c != "device_id"],
                         *LICENCE_COLUMNS[1:], *INSTALLED_COLUMNS[1:])


def licence_inspection_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence with its inspections, if any.

    Written as matched rows plus unmatched licences so that a device with a
    large share of the inspections can be split across tasks.
    """
    insp = load_table(spark, data_dir, "inspections").select(*INSPECTION_COLUMNS)
    joined = relational.merge_left(licences(spark, data_dir), insp, "device_id", skewed_right=True)
    return joined.select(*LICENCE_COLUMNS, "inspection_id", "inspection_date", "inspection_type",
                         "inspection_outcome")


def orders_licence_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each compliance order with its device's licence status."""
    orders = load_table(spark, data_dir, "compliance_orders").select("order_id", "device_id")
    status = licences(spark, data_dir).select("device_id", "licence_status")
    return relational.salted_join(orders, status, "device_id", "left",
                                  spread=F.xxhash64("order_id")) \
        .select("order_id", "device_id", "licence_status")



def registry_inspection_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled registry rows and inspections, full outer join on the
    device key: registry devices never inspected and inspections of devices
    outside the registry both stay, to size the gap between the two."""
    insp = load_table(spark, data_dir, "inspections").select(*INSPECTION_COLUMNS)
    joined = relational.merge_outer_skewed(reconciled_rows(spark, data_dir), insp, "device_id")
    return joined.select(*REGISTRY_COLUMNS, "inspection_id", "inspection_date", "inspection_type",
                         "inspection_outcome")
