"""Entry point that runs all invoice and site workbook loads."""

from pyspark.sql import DataFrame, SparkSession

from closebook.plans.uploads.invoices import load_invoices
from closebook.plans.uploads.master import publish_master
from closebook.plans.uploads.sites import load_sites
from closebook.sources.warehouse import Warehouse


def workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
    user: str | None = None,
) -> DataFrame:
    """Load the invoice and site workbooks, rebuild the master table, and return the audit log.

    Each workbook is parsed once. Previously loaded invoices stay in ``site_invoices`` if their
    site workbook is currently locked, and are removed if it has been deleted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir, user)
    load_sites(warehouse, strict)
    publish_master(warehouse, load_invoices(warehouse))
    return warehouse.log.completed().select("step_name", "run_status", "rows_written")
