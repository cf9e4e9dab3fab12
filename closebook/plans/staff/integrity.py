"""Key and constraint checks for the staff and cost tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.checks import (
    Constraints,
    find_missing_parent_keys,
    with_rejection_reasons,
)
from closebook.operators.ordered import add_global_row_number
from closebook.operators.reshape import create_empty_df, union_all
from closebook.sources.codes import get_code_list
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse, read_table

EMPLOYEE_VERSION_SCHEMA = """
    version_id bigint, id bigint, employee_code string, payee_id bigint, family_name string,
    company_code string, job_code string, grade_code string, start_date date, end_date date
"""


def _validate_versions(
    history: DataFrame, codes: DataFrame, existing: DataFrame
) -> DataFrame:
    constraints = Constraints(
        unique=["employee_code", "start_date"],
        required=["payee_id", "start_date", "end_date"],
        widths={"family_name": 150, "job_code": 10},
        parents={
            f"{list_name}_code": get_code_list(codes, list_name, code="code")
            for list_name in ("company", "job", "grade")
        },
    )
    incoming = history.select(existing.drop("id").columns)
    return with_rejection_reasons(
        incoming, constraints, existing, priority="version_id"
    )


def constrained_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every constraint violation from loading employee history into an empty table."""
    history = read_table(spark, data_dir, "employee_history")
    codes = read_table(spark, data_dir, "master_codes")
    validated = _validate_versions(
        history, codes, create_empty_df(spark, EMPLOYEE_VERSION_SCHEMA)
    )
    return validated.select("version_id", "employee_code", F.inline("reasons"))


def constrained_table_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load employee history into the typed table ``employee_versions``; return the accepted rows.

    The table is created if it is missing. Existing rows are kept and take precedence on unique key
    conflicts, and new ids continue from the current maximum. Rejected rows are written to
    ``employee_version_rejects`` with all their rejection reasons.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.log.step("constrained_table_load") as step:
        table = warehouse.table("employee_versions")
        table.create_if_absent(StructType.fromDDL(EMPLOYEE_VERSION_SCHEMA))
        existing = table.read()
        history = warehouse.read("employee_history")
        codes = warehouse.read("master_codes")
        validated = materialize(_validate_versions(history, codes, existing))
        is_valid = F.size("reasons") == 0
        rejects = warehouse.table("employee_version_rejects").replace(
            validated.filter(~is_valid)
        )

        max_id = existing.agg(F.max("id")).first()[0] or 0
        valid_rows = validated.filter(is_valid).drop("reasons")
        result = table.append(
            add_global_row_number(valid_rows, ["version_id"], "id", start=max_id + 1)
        )
        step.rows_written, step.counts = result.count, {"rejected": rejects.count}
    return result.rows


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign key values in the staff and cost tables, with row counts."""
    table_names = (
        "eligibility",
        "employee_history",
        "scenario_wide",
        "merit_processes",
        "master_codes",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    employees = tables["employee_history"].select("employee_code")

    def get_valid_codes(list_name: str) -> DataFrame:
        return get_code_list(tables["master_codes"], list_name, code="code")

    foreign_keys = [
        ("eligibility", "process_id", tables["merit_processes"].select("process_id")),
        ("eligibility", "employee_code", employees),
        ("employee_history", "manager_code", employees),
        ("employee_history", "company_code", get_valid_codes("company")),
        ("employee_history", "job_code", get_valid_codes("job")),
        ("scenario_wide", "oru", get_valid_codes("oru_level")),
        ("scenario_wide", "mru", get_valid_codes("mru_level")),
    ]
    return union_all(
        find_missing_parent_keys(tables[child_table], column, parent_keys).select(
            F.lit(child_table).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).cast("string").alias("missing_key"),
            "row_count",
        )
        for child_table, column, parent_keys in foreign_keys
    )
