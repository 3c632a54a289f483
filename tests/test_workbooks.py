"""Workbook folders read on the executors: shared and inline strings, sparse rows, empty rows."""

import io
import os
import zipfile

from pyspark.sql.datasource import InputPartition
from pyspark.sql.types import StructType

from marquee.sources import workbooks
from marquee.sources.workbooks import WorkbookReader, read_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _book(sheet_rows: str, shared: list[str]) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                           f'<sheet name="Umsatz" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
                           f'</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PKG}">'
                                      f'<Relationship Id="rId8" Type="{_REL}/worksheet" Target="worksheets/sheet2.xml"/>'
                                      f'<Relationship Id="rId7" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                                      f'</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>no</t></is></c></row></sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return buffer.getvalue()


def test_read_workbook_folder(spark, scratch_dir):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>city</t></is></c></row>'
            '<row r="3"><c r="A3"><v>44743.5</v></c><c r="C3" t="s"><v>2</v></c></row>'
            '<row r="4"><c r="B4" t="inlineStr"><is><t></t></is></c></row>'
            '<row r="5"><c r="B5" t="str"><v>12.0</v></c></row>')
    with open(os.path.join(scratch_dir, "umsatz_2022-07.xlsx"), "wb") as f:
        f.write(_book(rows, ["date", "total", " Zürich\t"]))
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not a workbook")
    out = read_workbooks(spark, scratch_dir, ["date", "total", "city"]).orderBy("rowNo").collect()
    assert [tuple(r) for r in out] == [
        ("umsatz_2022-07.xlsx", 3, "44743.5", None, " Zürich\t"),
        ("umsatz_2022-07.xlsx", 5, None, "12.0", None),
    ]


def test_ingest_workbook_folder(spark, scratch_dir):
    import uuid

    from marquee.plans.revenue import ingest_revenue_workbooks
    from marquee.sources.tables import revenue_text_columns

    columns = revenue_text_columns()
    header = "".join(f'<c r="{chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)}1" t="inlineStr"><is><t>{c}</t></is></c>'
                     for i, c in enumerate(columns))
    cells = {"date": "2022/07/01 12:00", "orderId": " 12.7 ", "eventName": "KINO Ä", "adviser": "Max"}
    row = "".join(f'<c r="{chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)}2" t="inlineStr"><is><t>{cells[c]}</t></is></c>'
                  for i, c in enumerate(columns) if c in cells)
    with open(os.path.join(scratch_dir, "umsatz.xlsx"), "wb") as f:
        f.write(_book(f'<row r="1">{header}</row><row r="2">{row}</row>', []))
    table = f"revenue_{uuid.uuid4().hex[:8]}"
    out = ingest_revenue_workbooks(spark, scratch_dir, table, f"{scratch_dir}/table").first()
    assert (out.workbook, out.rowNo, out.orderId, out.eventName, out.adviser, out.owner) == \
        ("umsatz.xlsx", 2, 12, "kino ä", "max", "main")
    assert out.date is not None


def _long_book(path: str, rows: int) -> None:
    """A workbook whose sheet and strings are written piece by piece."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        with zipfile.ZipFile(io.BytesIO(_book("", []))) as small:
            for name in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels"):
                z.writestr(name, small.read(name))
        with z.open("xl/sharedStrings.xml", "w") as out:
            out.write(f'<sst xmlns="{_MAIN}"><si><t>id</t></si><si><t>name</t></si><si><t>note</t></si>'.encode())
            for k in range(rows):
                out.write(f"<si><r><t>name </t></r><r><t>{k}</t></r><rPh><t>reading</t></rPh></si>".encode())
            out.write(b"</sst>")
        with z.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            out.write(b'<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>')
            for k in range(rows):
                out.write(f'<row><c><v>{k}</v></c><c t="s"><v>{k + 3}</v></c><c t="inlineStr"><is><t>{"x" * 200}</t></is></c></row>'.encode())
            out.write(b"</sheetData></worksheet>")


def test_memory_does_not_grow_with_the_sheet(scratch_dir, monkeypatch):
    import tracemalloc

    monkeypatch.setattr(workbooks, "BATCH_CELLS", 6_000)  # so that short sheets have many batches and blocks
    monkeypatch.setattr(workbooks, "BLOCK_STRINGS", 50)

    def peak(rows: int) -> int:
        path = f"{scratch_dir}/{rows}.xlsx"
        _long_book(path, rows)
        schema = StructType.fromDDL("workbook string, rowNo int, name string, note string")
        tracemalloc.start()
        found = 0
        for batch in WorkbookReader(scratch_dir, schema).read(InputPartition(path)):
            assert batch.column("name")[0].as_py() == f"name {found}" and batch.column("rowNo")[0].as_py() == found + 2
            found += batch.num_rows
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == rows
        return top

    assert peak(40_000) < 1.5 * peak(10_000)


def test_one_partition_for_each_workbook(spark, scratch_dir):
    assert read_workbooks(spark, scratch_dir, ["total"]).count() == 0
    for k in range(3):
        with open(f"{scratch_dir}/{k}.xlsx", "wb") as out:
            out.write(_book('<row r="1"><c r="B1" t="s"><v>0</v></c></row><row r="9"><c r="B9"><v>5</v></c></row>', ["total"]))
    found = read_workbooks(spark, scratch_dir, ["total", "missing"])
    assert found.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, found.collect())) == [(f"{k}.xlsx", 9, "5", None) for k in range(3)]
    assert spark.read.format("xlsx").load(scratch_dir).first()["cells"] == {"total": "5"}
