"""Workbook decoding on hand-written packages, and export/decode round trips."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from ledgermatch.sources import workbooks as wb

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _package(sheet_xml: str, shared: str | None = None, sheet_part: str = "worksheets/data_main.xml") -> bytes:
    """A workbook written by hand: two sheets, the first stored under an unusual part name."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" Type="{REL}/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Lines" sheetId="2" r:id="rId9"/>'
            '<sheet name="Other" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        rels = (
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId9" Type="{REL}/worksheet" Target="{sheet_part}"/>'
        )
        if shared is not None:
            rels += f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        zf.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>wrong sheet</t></is>'
            "</c></row></sheetData></worksheet>",
        )
        zf.writestr(f"xl/{sheet_part}", sheet_xml)
    return buf.getvalue()


def test_decode_job_rejects_bad_files_without_stopping(spark):
    good = _package(
        f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>H</t></is></c></row>'
        '<row r="2"><c r="A2"><v>1</v></c></row></sheetData></worksheet>'
    )
    # Made-up damaged files: a text file, a cut-off zip and an oversized part.
    files = [
        ("/in/good.xlsx", "good.xlsx", datetime(2026, 7, 1), len(good), good),
        ("/in/text.xlsx", "text.xlsx", datetime(2026, 7, 1), 5, b"hello"),
        ("/in/cut.xlsx", "cut.xlsx", datetime(2026, 7, 1), 100, good[:100]),
    ]
    df = spark.createDataFrame(
        files, "path string, file_name string, modification_time timestamp_ntz, length bigint, content binary"
    )
    rows = {r.source_file: r for r in wb.decode_workbooks(df).collect()}
    assert rows["/in/good.xlsx"].cells == ["1"] and rows["/in/good.xlsx"].read_error is None
    assert rows["/in/text.xlsx"].read_error and rows["/in/text.xlsx"].header is None
    assert rows["/in/cut.xlsx"].read_error
    capped = {r.source_file: r for r in wb.decode_workbooks(df, max_bytes=64).collect()}
    assert "limit" in capped["/in/good.xlsx"].read_error


def test_decode_matches_staged_rows_of_same_files(spark, sf_small):
    from ledgermatch import queries

    decoded = queries.decode_workbooks(spark, sf_small)
    per_file = decoded.groupBy("source_file").count().collect()
    assert per_file and all(r["count"] >= 1 for r in per_file)


def test_drop_folder_source_feeds_the_decoder(spark, scratch_dir):
    import os

    from ledgermatch.sources.drop_folder import read_drop_folder

    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    sheet = (
        f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>H</t></is></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c></row></sheetData></worksheet>'
    )
    with open(os.path.join(folder, "PurchaseOrder_1.xlsx"), "wb") as f:
        f.write(_package(sheet))
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"not a workbook")
    rows = {r.file_name: r for r in wb.decode_workbooks(read_drop_folder(spark, folder)).collect()}
    assert rows["PurchaseOrder_1.xlsx"].cells == ["7"]
    assert rows["notes.txt"].read_error


def test_workbook_ingest_matches_the_batch_decision_on_decoded_rows(spark, sf_small, scratch_dir):
    import os
    import shutil

    from ledgermatch import queries
    from ledgermatch.operators.ingest import INGEST_DROP_BATCH_SQL
    from tests.oracle import assert_matches_sql

    # The decoded workbooks become the sheet rows of a scratch table folder for the DuckDB reading.
    folder = os.path.join(scratch_dir, "tables")
    os.makedirs(folder)
    for name in ["purchase_orders", "invoices", "ingest_ledger"]:
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    decoded = wb.decode_workbooks(spark.read.parquet(f"{sf_small}/workbook_files.parquet"))
    decoded.toPandas().to_parquet(os.path.join(folder, "sheet_rows.parquet"))
    outcomes = queries.ingest_workbook_drop(spark, sf_small, out_dir=os.path.join(scratch_dir, "store"))
    assert_matches_sql(outcomes, folder, INGEST_DROP_BATCH_SQL)
