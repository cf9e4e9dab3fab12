import csv
import io
import random
from decimal import Decimal

import pytest

from closebook.sources.delimited import (
    read_folder_lines,
    split_files_into_lines,
    parse_lines,
)
from tests.support import make_df

HEADER = "Name,Note,Amount"
SCHEMA = "name string, note string, amount decimal(26,6)"


@pytest.fixture(params=["column", "folder"])
def parse(request, spark, tmp_path):
    """Return a function that parses CSV content via a binary column or a file in a folder."""

    def parse_content(content, encoding="utf-8", block_bytes=5000):
        if request.param == "column":
            file_rows = [
                ("a.csv", content.encode(encoding)),
                ("b.csv", b""),
                ("c.csv", None),
            ]
            lines_df = split_files_into_lines(
                make_df(spark, "relative_path string, file_bytes binary", file_rows),
                block_bytes,
            )
        else:
            (tmp_path / "a.csv").write_bytes(content.encode(encoding))
            lines_df = read_folder_lines(spark, str(tmp_path), block_bytes)
        return parse_lines(lines_df, SCHEMA).sort("line_no").collect()

    return parse_content


def test_round_trips_csv_writer_output(parse):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices('a ,"\\#\t;ż😀', k=rng.randrange(5))) for _ in range(4000)
    ]
    rows = [*zip(texts[::2], texts[1::2]), ("x" * 100_000, '"' * 100_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("\ufeffName", "Note", "Amount"), *[(*row, "1") for row in rows]]
    )
    parsed = parse(buffer.getvalue())
    assert [(row.name, row.note, row.reject_reason) for row in parsed] == [
        (name or None, note or None, None) for name, note in rows
    ]


def test_malformed_lines_are_rejected_with_reason(parse):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        "a,b,1.0000005": (None, Decimal("1.000001")),
        'a,b,"-2.5"': (None, Decimal("-2.5")),
        ',"",': (None, None),
        "a,b": ("FIELD_COUNT", None),
        " ": ("FIELD_COUNT", None),
        "a,b,,": ("FIELD_COUNT", None),
        'a,"b,': ("FIELD_COUNT", None),
        'a,b,"1,250.00"': ("BAD_VALUE", None),
        "a,b,1e3": ("BAD_VALUE", None),
        "a,b, 1": ("BAD_VALUE", None),
        "a,b," + "9" * 30: ("BAD_VALUE", None),
    }
    parsed = parse("\n".join([HEADER, "", *expected_by_line]))
    assert {
        row.line: (row.reject_reason, row.amount) for row in parsed
    } == expected_by_line
    assert {row.relative_path for row in parsed} == {"a.csv"}


@pytest.mark.parametrize("block_bytes", [1, 2, 6, 7, 100])
def test_line_numbers_include_header_and_empty_lines(parse, block_bytes):
    parsed = parse(
        "h\n\na,b,3\r\na,b,4\n\n\nlong name,b,7\na,b,8", block_bytes=block_bytes
    )
    assert [(row.line_no, row.amount) for row in parsed] == [
        (n, n) for n in (3, 4, 7, 8)
    ]


def test_non_utf8_line_is_rejected(parse):
    parsed = parse(f"{HEADER}\nRückstellung,b,1\nplain,b,2", "latin-1")
    assert [row.reject_reason for row in parsed] == ["BAD_ENCODING", None]
