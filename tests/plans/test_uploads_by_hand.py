"""Compare the workbook jobs with a regex-based reference implementation on the sample stage."""

import html
import io
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from closebook.plans.uploads import master, sites
from closebook.streaming.stage import stream_site_workbooks
from tests.support import count_rows, get_sample_dir

INVOICE_SHEETS = [
    "Faktury_Przeniesione",
    "Faktury_Manualne",
    "Faktury_Wynagrodzenie",
    "Faktury_Sprzedaz",
]
ALL_SHEETS = [*INVOICE_SHEETS, "Wartosci_Kontraktu"]


def extract_xml_texts(xml):
    return [
        html.unescape(text)
        for text in re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)
    ]


def parse_cell_value(attributes, body, shared_strings):
    if "inlineStr" in attributes:
        return extract_xml_texts(body)[0]
    raw_value = re.search("<v>(.*)</v>", body)[1]
    if 't="s"' in attributes:
        return shared_strings[int(raw_value)]
    if 't="b"' in attributes:
        return raw_value == "1"
    return (
        date(1899, 12, 30) + timedelta(int(raw_value))
        if 's="1"' in attributes
        else Decimal(raw_value)
    )


def read_workbook(content):
    """Return each sheet's headers and row dicts, or None if the content is not a workbook."""
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = extract_xml_texts(parts.get("xl/sharedStrings.xml", ""))
    workbook = {}
    rel_targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        cells_by_row = defaultdict(dict)
        xml = parts[f"xl/{rel_targets[rel_id]}"]
        for column, row_no, *cell in re.findall(
            r'<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', xml, re.S
        ):
            cells_by_row[row_no][column] = parse_cell_value(*cell, shared_strings)
        headers = cells_by_row.pop("1", {})
        rows = [
            {headers[column]: value for column, value in row.items()}
            for row in cells_by_row.values()
        ]
        workbook[html.unescape(name)] = list(headers.values()), rows
    return workbook


def only(expected_type, value):
    return value if isinstance(value, expected_type) else None


def stem(path):
    return path.split("/")[-1].split(".")[0]


class Stage:
    def __init__(self, folder):
        self.folder = folder
        feed = (
            pq.read_table(f"{folder}/stage_files.parquet")
            .sort_by("change_id")
            .to_pylist()
        )
        self.changes = {
            change["relative_path"]: change
            for change in feed
            if (change["relative_path"] or "").endswith((".xlsx", ".xlsm"))
        }
        self.books = {
            path: workbook
            for path, change in self.changes.items()
            if change["change_action"] == "INSERT"
            and (workbook := read_workbook(change["file_bytes"]))
        }
        codes = pq.read_table(f"{folder}/master_codes.parquet").to_pylist()
        self.registers = {
            entry["code"] for entry in codes if entry["list_name"] == "register"
        }

    def rows(self, folder="", sheet_names=None):
        for path, workbook in self.books.items():
            for sheet, (headers, rows) in workbook.items():
                if path.startswith(folder) and (
                    sheet_names is None or sheet in sheet_names
                ):
                    yield from (
                        (path, sheet, headers, *row) for row in enumerate(rows, start=1)
                    )

    def site_rows(self):
        for path, _, _, row_no, row in self.rows("sites/", ["Faktury"]):
            yield {
                "relative_path": path,
                "row_no": row_no,
                "site": self.changes[path]["site"],
                "document_no": row.get("VaV_Dokument"),
                "tax_id": row.get("VaV_KntNipE"),
                "issued_on": only(date, row.get("Data")),
                "amount": only(Decimal, row.get("Razem_Netto")),
                "category": row.get("Kategoria"),
                "paid": only(bool, row.get("Zaplacona")),
                "remark": row.get("Komentarz"),
            }

    def violations(self):
        violations, seen = set(), set()
        for path, workbook in self.books.items():
            if path.startswith("invoices/"):
                violations |= {
                    (path, sheet, "MISSING_SHEET", None, None)
                    for sheet in ALL_SHEETS - workbook.keys()
                }
        for path, sheet, headers, _, row in self.rows("invoices/", ALL_SHEETS):
            for header in {"VaV_Rejestr_Master", "VaV_Rejestr_Optima", "Budowa"} & set(
                headers
            ):
                if row.get(header) not in self.registers:
                    violations.add((path, sheet, "DOMAIN", header, row.get(header)))
            if sheet not in INVOICE_SHEETS:
                continue
            for header in {
                "VaV_Dokument",
                "VaV_KntNipE",
                "VaV_Rejestr_Master",
            } - row.keys():
                violations.add((path, sheet, "REQUIRED", header, None))
            if only(Decimal, row.get("Razem_Netto")) is None:
                violations.add((path, sheet, "REQUIRED", "Razem_Netto", None))
            duplicate = (
                path,
                sheet,
                "DUPLICATE",
                row.get("VaV_Dokument"),
                row.get("VaV_KntNipE"),
            )
            variant = (
                row.get("VaV_Wariant") if sheet == "Faktury_Przeniesione" else None
            )
            if (duplicate, variant) in seen:
                violations.add(duplicate)
            seen.add((duplicate, variant))
        return violations

    def clean_rows(self, sheet_names):
        invalid_paths = {violation[0] for violation in self.violations()}
        return [
            row
            for row in self.rows("invoices/", sheet_names)
            if row[0] not in invalid_paths
        ]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def stage(request):
    return Stage(get_sample_dir(request.param))


def test_batch_and_streaming_site_rows_match_reference(spark, stage):
    expected_rows = list(stage.site_rows())
    batch_df = sites.site_workbook_combine(spark, stage.folder)
    assert count_rows(batch_df) == Counter(tuple(row.values()) for row in expected_rows)
    streamed_df = stream_site_workbooks(spark, stage.folder)
    assert count_rows(streamed_df) == Counter(
        tuple(
            (stage.changes[row["relative_path"]] | row)[name]
            for name in streamed_df.columns
        )
        for row in expected_rows
    )


def test_site_statuses_match_reference(spark, stage):
    def get_expected_status(path, change):
        if change["change_action"] != "INSERT":
            return "MISSING", None
        if path not in stage.books:
            return "LOCKED" if change["file_bytes"] is None else "UNREADABLE", None
        sheet = stage.books[path].get("Faktury")
        return ("LOADED", len(sheet[1])) if sheet else ("NO_SHEET", None)

    assert count_rows(
        sites.site_ingest_status(spark, stage.folder).drop("table_name")
    ) == Counter(
        (path, change["site"], *get_expected_status(path, change))
        for path, change in stage.changes.items()
        if path.startswith("sites/")
    )


def test_double_booked_invoices_match_reference(spark, stage):
    rows_by_invoice = defaultdict(list)
    for row in stage.site_rows():
        rows_by_invoice[row["document_no"], row["tax_id"]].append(row)
    expected = Counter()
    for key, rows in rows_by_invoice.items():
        paths = {row["relative_path"] for row in rows}
        site_names = {row["site"] for row in rows} - {None}
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        if None not in key and len(paths) > 1:
            amount = sum(amounts) if amounts else None
            expected[
                (*key, len(paths), len(site_names), len(rows), min(paths), amount)
            ] += 1
    assert count_rows(sites.double_booked_invoices(spark, stage.folder)) == expected


def test_master_invoices_match_reference(spark, stage):
    headers = [
        "VaV_Wariant",
        "Data",
        "VaV_Rejestr_Master",
        "VaV_Rejestr_Optima",
        "Razem_Netto",
    ]
    manual_entries = defaultdict(lambda: defaultdict(list))
    for path, sheet, _, row_no, row in stage.clean_rows(INVOICE_SHEETS):
        invoice_key = row["VaV_Dokument"], row["VaV_KntNipE"]
        entry = (None, path, sheet, row_no, *invoice_key, *map(row.get, headers))
        manual_entries[invoice_key][
            sheet != "Faktury_Przeniesione", path, sheet
        ].append(entry)
    expected = Counter(
        entry
        for by_source in manual_entries.values()
        for entry in by_source[min(by_source)]
    )
    for record in pq.read_table(f"{stage.folder}/system_invoices.parquet").to_pylist():
        if (
            invoice_key := (record["document_no"], record["tax_id"])
        ) not in manual_entries:
            details = (
                None,
                record["issued_on"],
                record["register_name"],
                None,
                record["amount"],
            )
            expected[record["entry_id"], None, None, None, *invoice_key, *details] += 1
    assert count_rows(master.invoice_master_merge(spark, stage.folder)) == expected


def test_site_costs_match_reference(spark, stage):
    row_counts = Counter()
    costs = Counter()
    unpaid = Counter()
    contracts = Counter()
    for row in stage.site_rows():
        row_counts[row["site"]] += 1
        costs[row["site"]] += row["amount"] or 0
        unpaid[row["site"]] += 0 if row["paid"] else row["amount"] or 0
    for *_, row in stage.clean_rows(["Wartosci_Kontraktu"]):
        contracts[row["Budowa"]] += row["Wartosc"]
    cost_ratios = {
        site: float(costs[site]) / float(value)
        for site, value in contracts.items()
        if value
    }
    assert count_rows(sites.site_cost_summary(spark, stage.folder)) == Counter(
        (
            site,
            row_counts[site],
            costs[site],
            unpaid[site],
            contracts.get(site),
            cost_ratios.get(site),
        )
        for site in (row_counts.keys() | contracts.keys()) - {None}
    )
