"""XLSX and CSV writers and minimal reference readers for tests."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, time, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_EXCEL_EPOCH = date(1899, 12, 30)
_COLUMN_LETTERS = [a + b for a in ("", "A", "B") for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]

BUILT_IN_STYLES = (
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/></cellXfs>'
)


def xlsx_from_xml(sheets, strings="", styles=BUILT_IN_STYLES, settings=""):
    """Build a workbook from each sheet's <row> elements, numbering parts in reverse sheet order."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(sheet_name)} r:id="t{n}"/>'
        for sheet_name, n in part_numbers.items()
    )
    relationships = [
        (f"t{n}", "worksheet", f"worksheets/sheet{n}.xml")
        for n in part_numbers.values()
    ]
    relationships += [
        ("a", "sharedStrings", "/xl/sharedStrings.xml"),
        ("b", "styles", "styles.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    parts = {
        "workbook.xml": ("workbook", f"{settings}<sheets>{sheets_xml}</sheets>"),
        "_rels/workbook.xml.rels": ("Relationships", relationships_xml),
        "sharedStrings.xml": ("sst", strings),
        "styles.xml": ("styleSheet", styles),
    }
    for sheet_name, n in part_numbers.items():
        parts[f"worksheets/sheet{n}.xml"] = (
            "worksheet",
            f"<sheetData>{sheets[sheet_name]}</sheetData>",
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, (root, body) in parts.items():
            document = f'<{root} xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{body}</{root}>'
            archive.writestr(f"xl/{name}", document)
    return buffer.getvalue()


def xlsx(sheets):
    """Build a workbook from rows of Python values. Strings are inline in row 1, else shared."""
    shared_strings = {}

    def format_text(value):
        return f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'

    def format_cell(value, row_no):
        if isinstance(value, str) and row_no == 1:
            return f't="inlineStr"><is>{format_text(value)}</is>'
        if isinstance(value, str):
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - _EXCEL_EPOCH).days}</v>'
        if isinstance(value, time):
            return f's="2"><v>{(value.hour * 3600 + value.minute * 60 + value.second) / 86400}</v>'
        return f"><v>{value}</v>"

    def format_row(row_no, cells):
        non_null_cells = [
            (letter, value)
            for letter, value in zip(_COLUMN_LETTERS, cells)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{letter}{row_no}" {format_cell(value, row_no)}</c>'
            for letter, value in non_null_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    xml_by_sheet = {
        name: "".join(format_row(*r) for r in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return xlsx_from_xml(
        xml_by_sheet,
        "".join(f"<si>{format_text(value)}</si>" for value in shared_strings),
    )


def read_xlsx(content):
    """Return [(sheet name, {row number: {column letter: text}})], or None if unreadable."""

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        style = cell.getAttribute("s")
        value = get_text(cell, "v")
        if cell_type:
            readers = {
                "s": lambda: shared_strings[int(value)],
                "b": lambda: str(value == "1"),
            }
            return readers.get(cell_type, lambda: get_text(cell, "t"))()
        if format_ids[int(style or 0)] == "14":
            return str(_EXCEL_EPOCH + timedelta(days=int(float(value))))
        if format_ids[int(style or 0)] == "21":
            return (
                f"{datetime.min + timedelta(days=float(value), seconds=0.5):%H:%M:%S}"
            )
        return value

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        shared_strings = [
            get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        styles = find_elements("xl/styles.xml", "cellXfs")[0].childNodes
        format_ids = [style.getAttribute("numFmtId") for style in styles]
        relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
            for rel in relationships
        }
        sheets = []
        for sheet in find_elements("xl/workbook.xml", "sheet"):
            rows = {}
            for cell in find_elements(parts[sheet.getAttribute("r:id")], "c"):
                letter, row_no = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                if value := parse_cell(cell):
                    rows.setdefault(int(row_no), {})[letter] = value
            sheets.append((sheet.getAttribute("name"), rows))
        return sheets
    except (zipfile.BadZipFile, ExpatError):
        return None


def format_csv(records, line_end="\n"):
    """Serialize records as RFC 4180 text."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def read_csv(text):
    """Parse CSV text into a header and data records, skipping blank lines."""
    stream = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(stream) if record] or [[]]
    return header, records
