"""Jobs over compliance orders: date validation, cleaning, risk-score
imputation and scaling, per-device order text, and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoistline.functions.dates import ORDER_DATE_FORMATS, is_blank, parse_timestamp
from hoistline.functions.text import concat_text
from hoistline.operators import cleaning, profiling, relational
from hoistline.operators.asof import merge_asof
from hoistline.operators.ordering import asc_last, with_global_rank
from hoistline.operators.scaling import scale_column
from hoistline.session import run_dir
from hoistline.sources.files import read_csv, write_csv
from hoistline.sources.tables import load_table

ORDER_COLUMNS = ["order_id", "inspection_id", "device_id", "date_of_issue", "directive",
                 "additional_info", "risk_score"]
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("inspection_id", T.LongType()),
    T.StructField("device_id", T.LongType()), T.StructField("date_of_issue", T.StringType()),
    T.StructField("directive", T.StringType()), T.StructField("additional_info", T.StringType()),
    T.StructField("risk_score", T.DoubleType())])


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "compliance_orders").select(*ORDER_COLUMNS)


def order_text() -> F.Column:
    """Directive, a space, additional information; each NULL as one space."""
    return concat_text(["directive", "additional_info"], " ", " ")


def issue_date() -> F.Column:
    return parse_timestamp("date_of_issue", ORDER_DATE_FORMATS)


def complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no missing value in any column."""
    return relational.drop_incomplete(orders(spark, data_dir))


def orders_without_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that carry no risk score, whole rows; also written as CSV."""
    missing = relational.filter_missing(orders(spark, data_dir), "risk_score", missing=True)
    write_csv(missing, run_dir(spark, "orders_without_risk_score"), mode="errorifexists")
    return missing


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders as CSV and read them back with the same types."""
    path = write_csv(orders(spark, data_dir), run_dir(spark, "orders_csv"), mode="overwrite")
    return read_csv(spark, path, schema=ORDER_SCHEMA, null_tokens=("",))


def device_risk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (device, risk score) pairs with both present."""
    return profiling.distinct_combinations(orders(spark, data_dir), ["device_id", "risk_score"])


def risk_zero_as_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A risk score of 0 becomes missing."""
    return cleaning.value_to_null(orders(spark, data_dir).select("order_id", "device_id", "risk_score"),
                                  0.0, ["risk_score"])


def impute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing risk scores filled with the device's highest known score."""
    filled = cleaning.impute_from_group(
        orders(spark, data_dir).select("order_id", "device_id", "risk_score"),
        "device_id", "risk_score", "imputed_risk_score")
    return filled.select("order_id", "device_id", "risk_score", "imputed_risk_score")


def risk_score_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders without a score, as given and after imputation."""
    filled = cleaning.impute_from_group(orders(spark, data_dir).select("device_id", "risk_score"),
                                        "device_id", "risk_score", "imputed")
    stats = filled.agg(F.count("*").alias("row_count"),
                       F.count_if(F.col("risk_score").isNull()).alias("raw"),
                       F.count_if(F.col("imputed").isNull()).alias("imputed"))
    stages = stats.select("row_count", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("missing_rows")),
        F.struct(F.lit("imputed").alias("stage"), F.col("imputed").alias("missing_rows")))).alias("s"))
    return stages.select("s.stage", "row_count", "s.missing_rows",
                         F.try_divide(100.0 * F.col("s.missing_rows"), F.col("row_count"))
                         .alias("missing_percent"))


def risk_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation of the risk scores."""
    return profiling.score_summary(orders(spark, data_dir), "risk_score")


def _scaled(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    rows = orders(spark, data_dir).select("order_id", "risk_score")
    return scale_column(rows, "risk_score", method, "scaled").select("order_id", "risk_score", "scaled")


def risk_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "standard")


def risk_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "minmax")


def risk_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, "robust")


def risk_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error at most 1/10000 of the rows) with
    the exact count; a fixed-size sketch per task, merged once."""
    score = F.col("risk_score")
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], 10_000)
    return (orders(spark, data_dir).filter(score.isNotNull())
            .agg(F.count("*").alias("scored"), q.alias("q"))
            .select("scored", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def order_issue_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders (with parsed dates) go to a clean table, the rest to a
    quarantine table with a reason; the quarantine is returned. Bad rows never
    fail the job."""
    parsed = orders(spark, data_dir).withColumn("_hl_date", issue_date())
    reason = (F.when(F.col("date_of_issue").isNull(), "missing")
              .when(is_blank("date_of_issue"), "empty").otherwise("unparseable"))
    root = run_dir(spark, "order_issue_dates")
    clean = parsed.filter(F.col("_hl_date").isNotNull()).withColumn("date_of_issue", F.col("_hl_date"))
    clean.drop("_hl_date").write.parquet(f"{root}/clean")
    quarantine = parsed.filter(F.col("_hl_date").isNull()).select(
        "order_id", "date_of_issue", reason.alias("reason"))
    quarantine.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the issue date, fill missing text with one space and scores
    with 0, join the two texts, and number the rows in date order (undated
    last, then order id). The table is written in that order."""
    src = orders(spark, data_dir)
    prepared = src.select(
        "order_id", "inspection_id", "device_id", issue_date().alias("date_of_issue"),
        F.coalesce("directive", F.lit(" ")).alias("directive"),
        F.coalesce("additional_info", F.lit(" ")).alias("additional_info"),
        order_text().alias("directive_with_information"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"))
    ranked = with_global_rank(prepared, [asc_last("date_of_issue"), asc_last("order_id")],
                              "issue_rank")
    path = run_dir(spark, "prepared_orders")
    ranked.sortWithinPartitions("issue_rank").write.parquet(path)
    return spark.read.parquet(path)


def device_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, its order texts joined in issue-date order."""
    src = orders(spark, data_dir)
    date = issue_date()
    return profiling.concat_group_text(
        src, "device_id", order_text(), [date.isNull(), date, F.col("order_id")],
        name="order_text", count_name="orders").select("device_id", "orders", "order_text")


def history_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device of the feature table, the text of orders issued at its
    history inspections (never at the anchor), in issue-date order; one
    space when there are none.

    The feature table's devices are those with a history and a known anchor
    outcome; both follow from the per-device anchor aggregate, so the
    feature maps are not built here.
    """
    from hoistline.operators.windows import anchor_order
    from hoistline.plans.inspections import inspections

    insp = inspections(spark, data_dir).filter(F.col("device_id").isNotNull())
    order, _ = anchor_order("inspection_date", "inspection_id", "latest")
    anchors = insp.groupBy("device_id").agg(
        F.max(F.struct(order.alias("o"), F.col("inspection_outcome").alias("outcome"))).alias("_hl_a"))
    history = (relational.salted_join(insp, anchors, "device_id", "inner",
                                      spread=F.xxhash64("inspection_id"))
               .filter(F.col("inspection_id") != F.col("_hl_a.o.id"))
               .select("inspection_id", "device_id").distinct())
    devices = (anchors.filter(F.col("_hl_a.outcome").isNotNull()).select("device_id")
               .join(history.select("device_id").distinct(), "device_id", "left_semi"))
    src = orders(spark, data_dir).drop("device_id")
    owned = src.join(history, "inspection_id", "inner")
    date = issue_date()
    texts = profiling.concat_group_text(owned, "device_id", order_text(),
                                        [date.isNull(), date, F.col("order_id")], name="order_text")
    return (devices.join(texts, "device_id", "left")
            .select("device_id", F.coalesce("order_text", F.lit(" ")).alias("order_text")))


def history_features_with_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-device feature table with each device's leak-free history
    order text: the dataset the classifier and the text encoder read."""
    from hoistline.plans.inspections import history_features_latest

    feats = history_features_latest(spark, data_dir)
    texts = history_order_text(spark, data_dir)
    return feats.join(texts, "device_id", "left").select(
        *feats.columns, F.coalesce("order_text", F.lit(" ")).alias("order_text"))


def order_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to compliance: for each order, its device's next inspection that
    found the orders cleared, and the calendar days until then. The inspection
    that issued an order never resolves it."""
    from hoistline.plans.inspections import inspections

    cleared = inspections(spark, data_dir).where(F.col("inspection_outcome") == "Orders Cleared")
    issued = orders(spark, data_dir).dropDuplicates(["order_id"]).select(
        "order_id", "device_id", F.col("inspection_id").alias("issued_by"), issue_date().alias("issued_at"))

    def resolve(rows: DataFrame, date: F.Column, after: F.Column) -> DataFrame:
        return merge_asof(rows, cleared, "device_id", [date, after],
                          [F.col("inspection_date"), F.col("inspection_id")],
                          ["inspection_id", "inspection_date"], "forward", "next")

    found = resolve(issued, F.col("issued_at"), F.lit(None).cast("bigint")).checkpoint(eager=True)
    own = F.coalesce(F.col("next.inspection_id") == F.col("issued_by"), F.lit(False))
    later = resolve(found.where(own).withColumnRenamed("next", "own"), F.col("own.inspection_date"),
                    F.col("own.inspection_id")).drop("own")
    days = F.date_diff(F.col("next.inspection_date").cast("date"), F.col("issued_at").cast("date"))
    return found.where(~own).unionByName(later).select(
        "order_id", "device_id", "issued_at", F.col("next.inspection_id").alias("resolved_by"),
        F.col("next.inspection_date").alias("resolved_at"), days.alias("days_open"))
