"""DDL schemas of the source tables."""

SCHEMAS = {
    "forecast_extract": """
        oru string, business string, plan_item string, currency string, time_label string,
        amount decimal(26,6), exported_at timestamp_ntz
    """,
    "kpi_results": """
        sources string, code string, oru string, mru string, data_type string, fiscal_year int,
        period_no int, type_period string, currency string, type_of_calc string, calc_name string,
        amount decimal(26,6)
    """,
    "growth_wide": """
        oru string, mru string, source_system string, select_led string, bmc_select string,
        bu_technology string, csg_bu string, period_view string, type_data string,
        growth_fy decimal(26,6),
    """
    + ", ".join(
        f"{measure}_{month:02d} decimal(26,6)"
        for measure in ("growth", "comp")
        for month in range(1, 13)
    ),
    "scenario_wide": """
        kpi_code string, oru string, mru string, fiscal_year_period string,
        ly_actual decimal(26,6), cy_actual decimal(26,6), fc decimal(26,6), tgt decimal(26,6)
    """,
    "ledger_lines": """
        fiscal_year int, period_no int, data_type string, p_bg string, p_bu string, r_mg string,
        r_market string, r_country string, r_subgroup string, team string, subteam string,
        fsi_06 string, fsi_key string, fa_key string, ri_01 string, is_co string,
        value_k_eur decimal(26,6), value_k_usd decimal(26,6), cost_indicator string,
        ri_group string, functional_area string, business string, business_name string,
        in_scope int, in_oru_scope int, actual_eur decimal(26,6)
    """,
    "report_cells": """
        oru string, mru string, team string, object_key string, kpi_key string, type_period string,
        fiscal_year int, month_no int, currency string, prompt_date date, data_type string,
        column_key string, column_label string, amount decimal(26,6)
    """,
    "master_codes": """
        list_name string, code string, mapped_to string, factor int, lvl03 string, lvl04 string,
        measured string, baseline string
    """,
    "merit_processes": """
        process_id bigint, scope_id bigint, scope_code string, status_id int, process_year int,
        eligibility_cutoff date, data_cutoff date, company_codes array<string>
    """,
    "employee_history": """
        version_id bigint, employee_code string, payee_id bigint, given_name string,
        family_name string, manager_code string, company_code string, country_code string,
        start_date date, end_date date, hire_date date, termination_date date, status_code int,
        job_code string, grade_code string, annual_salary decimal(26,6), nb_of_months int,
        ratings array<struct<rating_year: int, performance: string, talent: string>>
    """,
    "eligibility": """
        process_id bigint, employee_code string, scope_id bigint, payee_id bigint, status_code int,
        job_code string, performance string, talent string, country_code string,
        annual_salary decimal(26,6), nb_of_months int, hidden_flag int, hidden_flag_frozen int
    """,
    "stage_files": """
        change_id bigint, relative_path string, change_action string, changed_at timestamp_ntz,
        size_bytes bigint, site string, file_bytes binary
    """,
    "schema_objects": """
        database_name string, object_schema string, object_type string, object_name string,
        argument_signature string, created_at timestamp_ntz, ddl_text string
    """,
    "system_invoices": """
        entry_id bigint, document_no string, tax_id string, issued_on date, amount decimal(26,6),
        register_name string
    """,
    "file_locks": """
        lock_id bigint, relative_path string, locked_at timestamp_ntz, released_at timestamp_ntz
    """,
}

# The common schema that every source conforms to before loading into the staging table.
STAGED_FACT_SCHEMA = """
    source_name string, kpi_key string, sls_mkt_key string, mru string, oru string,
    comm_team string, data_type string, type_period string, month_no int, fiscal_year int,
    currency string, amount decimal(38,6)
"""
