import random
import subprocess
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F
from closebook.sources.folders import with_contents
from closebook.sources.stage import read_folder_listing
from tests.support import count_rows


@pytest.mark.parametrize("folder", ["stage", "our stage ż"])
def test_lists_and_reads_files_in_local_folder(spark, tmp_path, folder):
    (tmp_path / folder / "sites").mkdir(parents=True)
    (tmp_path / folder / "sites" / "Zał 100%+.xlsx").write_bytes(b"abc")
    (tmp_path / folder / "notes.txt").write_bytes(b"x")
    listing_df = read_folder_listing(spark, str(tmp_path / folder)).filter(
        "size_bytes > 1"
    )
    missing_df = listing_df.withColumn("relative_path", F.lit("gone"))
    contents_df = with_contents(
        listing_df.union(missing_df), str(tmp_path / folder)
    ).drop("changed_at")
    assert count_rows(contents_df) == {
        ("sites/Zał 100%+.xlsx", 3, b"abc"): 1,
        ("gone", 3, None): 1,
    }
