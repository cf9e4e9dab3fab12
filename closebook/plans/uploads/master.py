"""The master invoice table: invoices booked by accounting, merged with manual corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import total
from closebook.operators.keyed import lookup
from closebook.operators.merge import MERGE_ACTION_COLUMN, INSERT, KEEP, UPDATE
from closebook.operators.reshape import union_all
from closebook.plans.uploads.invoices import (
    INVOICE_LAYOUT,
    INVOICE_SHEETS,
    TRANSFERS,
    validated_rows,
)
from closebook.plans.uploads.sites import (
    INVOICE_KEY,
    site_invoices,
    extract_site_sheets,
)
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse

SUPERSEDED_REASON_COLUMN = "superseded_reason"
RESTATED = "RESTATED_BY_HAND"
KEPT_ELSEWHERE = "KEPT_ELSEWHERE"


def merge_invoices(booked_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Merge booked and manual invoice rows, setting ``superseded_reason`` on overridden rows.

    A booked invoice with no manual rows is retained (``KEEP``). One that was transferred to other
    registers or restated is superseded by the manual rows with the same document number and tax id
    (``UPDATE``). A manual invoice that was never booked is added (``INSERT``). If an invoice
    appears in several sheets, only one sheet is used: transfers take precedence, with ties broken
    by path and then sheet name. Every row keeps its own values, and ``booked_register`` is the
    alphabetically first register in which the invoice was booked.
    """
    manual_df = validated_df.filter(F.col("sheet_name").isin(INVOICE_SHEETS))
    is_not_transfer = (F.col("sheet_name") != TRANSFERS).alias("is_no_transfer")
    source_priority = F.struct(is_not_transfer, "relative_path", "sheet_name")
    preferred_source_df = manual_df.groupBy(*INVOICE_KEY).agg(
        F.min(source_priority).alias("leading")
    )
    bookings_df = booked_df.groupBy(*INVOICE_KEY).agg(
        F.count("*").alias("bookings"), F.min("register_name").alias("booked_register")
    )
    corrections_df = (
        lookup(
            manual_df,
            preferred_source_df.join(bookings_df, INVOICE_KEY, "left"),
            INVOICE_KEY,
        )
        .withColumn(
            MERGE_ACTION_COLUMN,
            F.when(F.col("bookings").isNull(), INSERT).otherwise(UPDATE),
        )
        .withColumn(
            SUPERSEDED_REASON_COLUMN,
            F.when(source_priority != F.col("leading"), KEPT_ELSEWHERE),
        )
        .drop("bookings")
    )
    originals_df = lookup(booked_df, preferred_source_df, INVOICE_KEY).withColumns(
        {
            MERGE_ACTION_COLUMN: F.lit(KEEP),
            SUPERSEDED_REASON_COLUMN: F.when(F.col("leading").isNotNull(), RESTATED),
        }
    )
    merged_df = union_all([corrections_df, originals_df])
    return merged_df.withColumn("superseded_by", F.col("leading.relative_path")).drop(
        "leading"
    )


def drop_superseded_rows(merged_df: DataFrame) -> DataFrame:
    """Return the merged rows that have not been superseded."""
    return merged_df.filter(F.col(SUPERSEDED_REASON_COLUMN).isNull()).drop(
        SUPERSEDED_REASON_COLUMN, "superseded_by"
    )


def publish_master(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    """Rebuild ``master_invoices`` and write the rows it excludes to ``superseded_invoices``."""
    with warehouse.log.step("invoice_master_merge") as step:
        merged_df = materialize(
            merge_invoices(warehouse.read("system_invoices"), validated_df)
        )
        write_results = warehouse.replace_together(
            master_invoices=drop_superseded_rows(merged_df),
            superseded_invoices=merged_df.dropna(
                subset=[SUPERSEDED_REASON_COLUMN]
            ).drop(MERGE_ACTION_COLUMN),
        )
        master_result = write_results["master_invoices"]
        step.rows_written = master_result.count
        step.counts = {"superseded": write_results["superseded_invoices"].count}
    return master_result.rows


def _load_validated_rows(warehouse: Warehouse) -> DataFrame:
    feed_df = warehouse.read("stage_files")
    codes_df = warehouse.read("master_codes")
    return materialize(validated_rows(feed_df, codes_df))


def invoice_master_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the master invoice table from booked invoices and validated workbooks."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    master_df = publish_master(warehouse, _load_validated_rows(warehouse))
    return master_df.select(
        "entry_id", "relative_path", "sheet_name", "row_no", *INVOICE_LAYOUT
    )


def reconcile_invoices(site_invoices_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Reconcile each site's invoices with those booked in its register and set ``match_status``.

    ``UNIDENTIFIED`` invoices lack a document number or tax id. ``MATCHED`` and ``AMOUNT_DIFFERS``
    invoices appear on both sides, and ``NOT_AT_SITE`` invoices only in the register. Invoices
    listed only by the site are ``OTHER_REGISTER`` if booked elsewhere, otherwise ``NOT_BOOKED``.
    """
    site_entries_df = site_invoices_df.dropna(subset=["site"]).select(
        "site", *INVOICE_KEY, "amount"
    )
    registers_df = master_df.selectExpr("register_name AS site", *INVOICE_KEY, "amount")
    bookings_df = lookup(
        registers_df, site_entries_df.select("site").distinct(), ["site"], "left_semi"
    )
    at_site = F.col("at_site")
    comparison_df = (
        site_entries_df.withColumn("at_site", F.lit(True))
        .union(bookings_df.withColumn("at_site", F.lit(False)))
        .groupBy("site", *INVOICE_KEY)
        .agg(
            total(F.when(at_site, F.col("amount"))).alias("site_amount"),
            total(F.when(~at_site, F.col("amount"))).alias("master_amount"),
            F.some(at_site).alias("listed"),
            F.some(~at_site).alias("booked"),
        )
    )
    master_keys_df = master_df.select(
        *INVOICE_KEY, F.lit(True).alias("known")
    ).distinct()
    status = (
        F.when(F.col("document_no").isNull() | F.col("tax_id").isNull(), "UNIDENTIFIED")
        .when(F.col("site_amount") == F.col("master_amount"), "MATCHED")
        .when(F.col("listed") & F.col("booked"), "AMOUNT_DIFFERS")
        .when(F.col("booked"), "NOT_AT_SITE")
        .when(F.col("known"), "OTHER_REGISTER")
        .otherwise("NOT_BOOKED")
    )
    return lookup(comparison_df, master_keys_df, INVOICE_KEY).select(
        "site",
        *INVOICE_KEY,
        "site_amount",
        "master_amount",
        status.alias("match_status")
    )


def site_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every construction site's invoices with the master invoice table."""
    warehouse = Warehouse(spark, data_dir)
    site_invoices_df = site_invoices(extract_site_sheets(warehouse.read("stage_files")))
    master_df = drop_superseded_rows(
        merge_invoices(
            warehouse.read("system_invoices"), _load_validated_rows(warehouse)
        )
    )
    required_columns = [*INVOICE_KEY, "amount"]
    return reconcile_invoices(
        materialize(site_invoices_df.select("site", *required_columns)),
        materialize(master_df.select("register_name", *required_columns)),
    )
