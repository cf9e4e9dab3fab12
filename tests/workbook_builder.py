"""Build small XLSX test workbooks that mimic the output of spreadsheet applications."""

import io
from datetime import date
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML for a cell: its attributes after ``r``, the closing ``>`` and its content."""


def build_workbook(sheets: dict[str, list[list]], properties: str = "") -> bytes:
    """Serialize the given sheets to XLSX bytes, omitting cells whose value is ``None``."""
    shared_strings = {}

    def render_cell(value, column_index, row_number):
        address = (
            ("A" if column_index >= 26 else "")
            + chr(ord("A") + column_index % 26)
            + str(row_number)
        )
        if value is None:
            return ""
        if isinstance(value, RawCell):
            body = value
        elif isinstance(value, bool):
            body = f't="b"><v>{int(value)}</v>'
        elif isinstance(value, date):
            body = f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        elif isinstance(value, str):
            body = (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        else:
            body = f"><v>{value}</v>"
        return f'<c r="{address}" {body}</c>'

    def render_row(values, row_number):
        cells_xml = "".join(
            render_cell(value, column_index, row_number)
            for column_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    parts = {"styles": ("styles.xml", STYLES_XML)}
    for sheet_index, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            render_row(values, row_number)
            for row_number, values in enumerate(rows, start=1)
        )
        sheet_xml = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"worksheet{sheet_index}"] = (
            f"worksheets/part{sheet_index}.xml",
            sheet_xml,
        )
    strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    ).replace("\r", "_x000D_")
    parts["sharedStrings"] = (
        "sharedStrings.xml",
        f"<sst {MAIN_XMLNS}>{strings_xml}</sst>",
    )

    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_id.rstrip("0123456789")}" Target="{target}"/>'
        for rel_id, (target, _) in parts.items()
    )
    sheet_list_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="worksheet{sheet_index}"/>'
        for sheet_index, name in enumerate(sheets)
    )
    workbook_xml = f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheet_list_xml}</sheets></workbook>'
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for target, part_xml in parts.values():
            archive.writestr(f"xl/{target}", part_xml)
    return buffer.getvalue()


def uploads(
    files: dict[str, bytes | None], first_id: int = 1, **overrides
) -> list[dict]:
    """Return one ``stage_files`` change feed row per file, with an INSERT action by default."""
    return [
        {
            "change_id": change_id,
            "relative_path": path,
            "change_action": "INSERT",
            "file_bytes": content,
        }
        | overrides
        for change_id, (path, content) in enumerate(files.items(), start=first_id)
    ]
