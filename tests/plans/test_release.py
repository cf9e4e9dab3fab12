from datetime import datetime

import pytest
from closebook.plans.release.dependencies import release_waves
from tests.support import write_input_tables


def make_definition_row(
    name, ddl, object_type="VIEW", database="DEV_DB", signature=None
):
    return (database, "S$1", object_type, name, signature, datetime(2024, 1, 1), ddl)


def test_release_waves_match_dependencies_by_exact_qualified_name(spark, tmp_path):
    objects = [
        make_definition_row("OLD", "", database="PROD_DB"),
        make_definition_row(
            "A", "DEV_DB.S$1.A DEV_DB.S$1.OLD XDEV_DB.S$1.B dev_db.S$1.B"
        ),
        make_definition_row("B", "DEV_DB.S$1.A.column"),
        make_definition_row("C", "DEV_DB.S$1.AB"),
        make_definition_row("D", None),
        make_definition_row("E", "DEV_DB.S$1.D"),
    ]
    waves_df = release_waves(
        spark, write_input_tables(tmp_path, schema_objects=objects)
    )
    expected = {"A": 1, "B": 2, "C": None, "D": None, "E": None}
    assert dict(waves_df.select("obj_name", "wave").collect()) == expected
