"""Ingestion of construction site workbooks, each listing the invoices booked on that site."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import safe_divide, total
from closebook.functions.logic import is_true
from closebook.functions.text import site_identifier
from closebook.operators.reshape import union_all
from closebook.plans.uploads.invoices import CONTRACTS, INVOICE_LAYOUT, validated_rows
from closebook.sources.scratch import write_new_folder
from closebook.sources.stage import is_upload, is_workbook, get_latest_changes
from closebook.sources.warehouse import Warehouse, read_table
from closebook.sources.workbooks import is_data_row, read_sheets, typed_cells

# Invoice sheet name, per-site table name prefix and column layout for site workbooks.
SITE_SHEET = "Faktury"
SITE_TABLE_PREFIX = "T_Master_Excel_Przypisanie_"
SITE_LAYOUT = {
    **{
        name: INVOICE_LAYOUT[name]
        for name in ("document_no", "tax_id", "issued_on", "amount")
    },
    "category": ("Kategoria", "string"),
    "paid": ("Zaplacona", "boolean"),
    "remark": ("Komentarz", "string"),
}
INVOICE_KEY = ["document_no", "tax_id"]

logger = logging.getLogger(__name__)


class SiteFileError(RuntimeError):
    """Raised in strict mode when site workbooks are missing or unreadable."""


def extract_site_sheets(feed_df: DataFrame) -> DataFrame:
    """Parse the latest version of each site workbook. ``fault`` says why a file was not read."""
    content = F.col("file_bytes")
    files_df = get_latest_changes(feed_df.filter(is_workbook("sites/"))).select(
        "relative_path",
        "change_id",
        "site",
        F.when(~is_upload(), "MISSING").when(content.isNull(), "LOCKED").alias("fault"),
        F.when(is_upload(), content).alias("file_bytes"),
    )
    parse_fault = F.when(F.col("error").isNotNull(), "UNREADABLE")
    return read_sheets(files_df, SITE_SHEET).withColumn(
        "fault", F.coalesce("fault", parse_fault)
    )


def site_invoices(sheets_df: DataFrame) -> DataFrame:
    """Return the typed rows of all invoice sheets, each tagged with the site of its source file."""
    rows_df = sheets_df.filter(is_data_row(SITE_SHEET))
    return rows_df.select("relative_path", "row_no", "site", *typed_cells(SITE_LAYOUT))


def get_file_statuses(sheets_df: DataFrame) -> DataFrame:
    """Return the load status, row count and site table name of each workbook."""
    row_count = F.max(F.when(F.col("sheet_name") == SITE_SHEET, F.col("row_no"))).cast(
        "long"
    )
    status = F.coalesce(
        "fault", F.when(row_count.isNull(), "NO_SHEET").otherwise("LOADED")
    )
    table_name = F.concat(F.lit(SITE_TABLE_PREFIX), site_identifier(F.col("site")))
    return (
        sheets_df.groupBy("relative_path", "site", "fault")
        .agg(status.alias("file_status"), row_count.alias("row_count"))
        .withColumn("table_name", table_name)
        .drop("fault")
    )


def site_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site workbook ever uploaded is loadable, locked, missing or invalid."""
    return get_file_statuses(
        extract_site_sheets(read_table(spark, data_dir, "stage_files"))
    )


def _get_unreadable_file_rows(
    existing_df: DataFrame, statuses_df: DataFrame
) -> DataFrame:
    """Return the previously loaded rows of files that still exist but are locked or unreadable."""
    unreadable_df = statuses_df.filter(
        F.col("file_status").isin("LOCKED", "UNREADABLE")
    )
    return existing_df.join(unreadable_df, "relative_path", "left_semi")


def load_sites(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write the rows of all loadable site workbooks to the warehouse and return them."""
    with warehouse.log.step("site_workbook_combine") as step:
        sheets_result = write_new_folder(
            extract_site_sheets(warehouse.read("stage_files")),
            locked=F.count_if(F.col("fault") == "LOCKED"),
            broken=F.count_if(F.col("fault").isin("MISSING", "UNREADABLE")),
        )
        statuses_df = (
            warehouse.table("site_file_status")
            .replace(get_file_statuses(sheets_result.rows))
            .rows
        )
        if locked_count := sheets_result.metrics["locked"]:
            logger.warning(
                "skipping %d locked site workbooks; see site_file_status", locked_count
            )
        if strict and (failed_count := sheets_result.metrics["broken"]):
            raise SiteFileError(
                f"{failed_count} files are missing or unreadable; see site_file_status"
            )

        site_invoices_df = loaded_df = site_invoices(sheets_result.rows)
        if (invoices_table := warehouse.table("site_invoices")).exists():
            site_invoices_df = loaded_df.union(
                _get_unreadable_file_rows(invoices_table.read(), statuses_df)
            )
        write_results = warehouse.replace_together(
            invoices_table,
            site_invoices=site_invoices_df,
            combined_site_invoices=loaded_df,
        )
        combined_result = write_results["combined_site_invoices"]
        step.rows_written, step.counts = combined_result.count, sheets_result.metrics
    return combined_result.rows


def site_workbook_combine(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Combine the invoice sheets of all loadable site workbooks into ``combined_site_invoices``.

    ``site_invoices`` also retains the previously loaded rows of locked or unreadable files, but not
    of deleted ones. ``site_file_status`` records the outcome for every file. Locked files are
    always skipped. Missing and unreadable files are skipped too, unless ``strict`` is set, in which
    case the load fails before modifying any invoices.
    """
    return load_sites(Warehouse(spark, data_dir, output_dir), strict)


def double_booked_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that appear in more than one site workbook."""
    per_file_df = (
        site_invoices(extract_site_sheets(read_table(spark, data_dir, "stage_files")))
        .dropna(subset=INVOICE_KEY)
        .groupBy(*INVOICE_KEY, "site", "relative_path")
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )
    return (
        per_file_df.groupBy(*INVOICE_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("site").alias("site_count"),
            F.sum("row_count").alias("row_count"),
            F.min("relative_path").alias("first_path"),
            total("amount").alias("amount"),
        )
        .filter(F.col("file_count") > 1)
    )


def site_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's invoiced and unpaid costs against its total contract value."""
    feed_df = read_table(spark, data_dir, "stage_files")
    costs_df = site_invoices(extract_site_sheets(feed_df)).dropna(subset=["site"])
    contracts_df = (
        validated_rows(feed_df, read_table(spark, data_dir, "master_codes"))
        .filter(F.col("sheet_name") == CONTRACTS)
        .select(F.col("register_name").alias("site"), F.col("amount").alias("contract"))
    )
    total_cost = F.zeroifnull(total("amount"))
    contract_value = total("contract")
    unpaid = F.zeroifnull(total(F.when(~is_true(F.col("paid")), F.col("amount"))))
    return (
        union_all([costs_df, contracts_df])
        .groupBy("site")
        .agg(
            F.count("row_no").alias("invoice_rows"),
            total_cost.alias("total_cost"),
            unpaid.alias("unpaid"),
            contract_value.alias("contract_value"),
            safe_divide(total_cost, contract_value).alias("used_share"),
        )
    )
