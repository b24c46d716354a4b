"""Zip bundles built in the test: nested zips, a hand-written workbook, a CSV and a GeoJSON."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from covermap.plans.bundles import bundle_inputs, bundle_refresh
from covermap.sources import archives, delimited, xlsx

HEADERS = [
    "Partner\nOrganisation\nCode",
    "Partner\nName",
    "PCN Code",
    "PCN Name",
    "Practice\nParent\nSub ICB Loc Code",
    "Practice to PCN\nRelationship\nStart Date",
    "Practice to PCN\nRelationship\nEnd Date",
]
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(rows, sheet_name="Core Partner Details") -> bytes:
    """A minimal XLSX: a notes sheet first, then the named sheet; header in shared strings.

    Data cells mix shared strings, inline strings and rich-text runs, and
    skip empty cells, as real exports do.
    """
    shared = list(HEADERS)

    def sidx(text):
        if text not in shared:
            shared.append(text)
        return shared.index(text)

    xml_rows = []
    header_cells = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{sidx(h)}</v></c>' for i, h in enumerate(HEADERS))
    xml_rows.append(f'<row r="1">{header_cells}</row>')
    for r, values in enumerate(rows, start=2):
        cells = []
        for i, v in enumerate(values):
            ref = f"{chr(65 + i)}{r}"
            if v is None:
                continue
            if i == 3:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            elif i == 1:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><r><t>{v[:2]}</t></r><r><t>{v[2:]}</t></r></is></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{sidx(v)}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    wb = (
        f'<?xml version="1.0"?><workbook xmlns="{MAIN}" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Notes" sheetId="1" r:id="rId1"/>'
        f'<sheet name="{sheet_name}" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


# Made-up practices; codes like 70F must stay text.
SHEET_ROWS = [
    ("P1", "Alpha Surgery", "G1", "Net One", "X1", "2019-07-01", None),
    ("P2", "Beta Practice", "G1", "Net One", "70F", "2019-07-01", None),
    ("P3", "Gamma Centre", "G2", "Net Two", "27D", "2019-07-01", "2021-03-31"),
    ("P3", "Gamma Centre", "G3", "Net Three", None, "2021-04-01", None),
]
CSV_TEXT = (
    "PUBLICATION,EXTRACT_DATE,PRACTICE_CODE,PRACTICE_NAME,PRACTICE_POSTCODE,SUB_ICB_CODE,PCN_CODE,SUPPLIER_NAME\n"
    '"Pub, Aug",2026-08-01,P1,"Alpha, ""The"" Surgery",QZ1 1AA,X1,G1,EMIS\n'
    "Pub,2026-08-01,P2,Beta,QZ1 1AB,70F,G1,NA\n"
    "Pub,2026-08-01,P3,Gamma,QZ1 1AC,,G3,TPP\n"
    "Pub,2026-08-01,P2,Beta,QZ1 1AB,70F,G1,\" TPP\"\n"
    "Pub,2026-08-01,0123,Zero,QZ1 1AD,,,#N/A\n"
)
COLLECTION = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "properties": {"code": "G1", "name": "Net One"},
         "geometry": {"type": "Point", "coordinates": [-1.0, 52.0]}},
        {"type": "Feature", "properties": {"code": "G3", "name": "Net Three", "ons_code": 7},
         "geometry": {"type": "Polygon", "coordinates": [[[-1, 52], [-0.9, 52], [-0.9, 52.1], [-1, 52]]]}},
        {"type": "Feature", "properties": {"name": "No code"}, "geometry": None},
    ],
}


def bundle(sheet_rows=SHEET_ROWS) -> bytes:
    return zipped(
        {
            "regmap-2026-08.zip": zipped({"regmap-2026-08.csv": CSV_TEXT.encode()}),
            "partners.zip": zipped({"partners.xlsx": workbook(sheet_rows)}),
            "pcn_map.json": json.dumps(COLLECTION).encode(),
            "docs/": b"",
        }
    )


@pytest.fixture()
def bundles(spark):
    doubled = SHEET_ROWS + [("P1", "Alpha Surgery", "G9", "Net Nine", "X9", "2020-01-01", None)]
    rows = [(1, "data.zip", bytearray(bundle())), (2, "data.zip", bytearray(bundle(doubled)))]
    return spark.createDataFrame(rows, "bundle_id BIGINT, file_name STRING, content BINARY")


def test_unpack_lists_members_two_levels_deep(bundles):
    got = {(r.bundle_id, r.member_path, r.depth) for r in archives.bundle_members(bundles).collect()}
    assert (1, "regmap-2026-08.zip", 1) in got
    assert (1, "regmap-2026-08.zip/regmap-2026-08.csv", 2) in got
    assert (1, "partners.zip/partners.xlsx", 2) in got
    assert not any(p.endswith("/") for _, p, _ in got)
    assert len([g for g in got if g[0] == 1]) == 5


def test_invalid_bundle_fails(spark):
    bad = spark.createDataFrame([(9, "data.zip", bytearray(b"not a zip"))], "bundle_id BIGINT, file_name STRING, content BINARY")
    with pytest.raises(Exception, match="not a valid zip"):
        archives.bundle_members(bad).collect()


def test_sheet_rows_keep_text_and_map_headers(bundles):
    rows = xlsx.partner_sheet_rows(archives.bundle_members(bundles)).filter("bundle_id = 1").collect()
    got = [(r.row_number, r.practice_code, r.pcn_code, r.sub_icb_code, r.end_date) for r in rows]
    assert got == [
        (2, "P1", "G1", "X1", None),
        (3, "P2", "G1", "70F", None),
        (4, "P3", "G2", "27D", "2021-03-31"),
        (5, "P3", "G3", None, None),
    ]


def test_missing_sheet_fails():
    with pytest.raises(xlsx.SheetError):
        xlsx.sheet_records(workbook(SHEET_ROWS, sheet_name="Other"), xlsx.PARTNER_SHEET, xlsx.PARTNER_HEADERS)


def test_csv_rows_keep_order_quotes_and_nulls(bundles):
    rows = delimited.csv_member_rows(archives.bundle_members(bundles)).filter("bundle_id = 1").collect()
    got = [(r.line_no, r.practice_code, r.supplier_name) for r in sorted(rows, key=lambda r: r.line_no)]
    assert got == [(2, "P1", "EMIS"), (3, "P2", None), (4, "P3", "TPP"), (5, "P2", " TPP"), (6, "0123", None)]


def test_refresh_per_bundle(spark, bundles, scratch):
    coverage, status = bundle_refresh(spark, bundles, scratch)
    got = {tuple(r) for r in coverage.collect()}
    # P2's last line is ' TPP', which counts in no column but keeps G1's row.
    assert got == {(1, "G1", 1, 0, 0, "X1"), (1, "G3", 0, 1, 0, None)}
    states = {r.bundle_id: r.status for r in status.collect()}
    assert states == {1: "ok", 2: "failed"}
    written = spark.read.option("header", True).csv(f"{scratch}/coverage").collect()
    assert {(int(r.bundle_id), r.pcn_code) for r in written} == {(1, "G1"), (1, "G3")}
    layer = spark.read.parquet(f"{scratch}/map_layer").collect()
    assert {(r.bundle_id, r.pcn_code) for r in layer} == {(1, "G1"), (1, "G3")}


def test_bundle_inputs_shapes(bundles):
    sheet, lines = bundle_inputs(archives.bundle_members(bundles))
    assert sheet.columns == ["bundle_id", "sheet_row", "partner_org_code", "pcn_code", "sub_icb_code", "end_date"]
    assert lines.columns == ["bundle_id", "source_file", "line_no", "practice_code", "supplier_name"]


def test_bundle_path_equals_table_path(spark, sf0001):
    """The sheet and extract tables written into a bundle give the same coverage as the tables."""
    from covermap.plans.coverage import coverage_table_job
    from covermap.sources import tables

    sheet = tables.partner_rows(spark, sf0001).orderBy("sheet_row").collect()
    rows = [
        (r.partner_org_code, r.partner_name, r.pcn_code, r.pcn_name, r.sub_icb_code, r.start_date, r.end_date)
        for r in sheet
    ]
    lines = tables.supplier_extracts(spark, sf0001).orderBy("source_file", "line_no").collect()
    buf = io.StringIO()
    import csv

    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["PUBLICATION", "EXTRACT_DATE", "PRACTICE_CODE", "PRACTICE_NAME", "PRACTICE_POSTCODE",
                "SUB_ICB_CODE", "PCN_CODE", "SUPPLIER_NAME"])
    for r in lines:
        w.writerow([r.publication, r.extract_date, r.practice_code, r.practice_name, r.practice_postcode,
                    r.sub_icb_code, r.pcn_code, r.supplier_name])
    blob = zipped(
        {
            "regmap-all.zip": zipped({"regmap-all.csv": buf.getvalue().encode()}),
            "partners.zip": zipped({"partners.xlsx": workbook([tuple(x.replace("&", "&amp;").replace("<", "&lt;") if x else x for x in r) for r in rows])}),
        }
    )
    bundles_df = spark.createDataFrame([(1, "data.zip", bytearray(blob))], "bundle_id BIGINT, file_name STRING, content BINARY")
    got, status = bundle_refresh(spark, bundles_df)
    assert [r.status for r in status.collect()] == ["ok"]
    want = {tuple(r) for r in coverage_table_job(spark, sf0001).collect()}
    assert {tuple(r)[1:] for r in got.collect()} == want


def python_members(blob: bytes):
    """(member_path, depth, bytes) of a zip and of the zips inside it, by plain zipfile."""
    out = []
    with zipfile.ZipFile(io.BytesIO(blob)) as outer:
        for name in outer.namelist():
            if name.endswith("/"):
                continue
            data = outer.read(name)
            out.append((name, 1, data))
            if name.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(data)) as inner:
                    out += [(f"{name}/{n}", 2, inner.read(n)) for n in inner.namelist() if not n.endswith("/")]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bundle_scans_over_the_tables_match_plain_python(spark, request, folder):
    import fnmatch

    import pandas as pd

    from covermap.plans import bundles as bundle_jobs
    from covermap.sources import tables

    tables_dir = request.getfixturevalue(folder)
    members = {}
    for r in tables.bundle_files(spark, tables_dir).select("bundle_id", "content").collect():
        for path, depth, data in python_members(bytes(r.content)):
            members[(r.bundle_id, path)] = (depth, data)

    unpacked = {
        (r.bundle_id, r.member_path): (r.depth, r.size, bytes(r.content))
        for r in bundle_jobs.bundle_unpack_job(spark, tables_dir).collect()
    }
    assert unpacked == {k: (d, len(b), b) for k, (d, b) in members.items()}

    want_lines = []
    for (bid, path), (_, data) in members.items():
        if fnmatch.fnmatch(path.rsplit("/", 1)[-1], "regmap-*.csv"):
            pdf = pd.read_csv(io.BytesIO(data), dtype=str, encoding="utf-8-sig")
            for code, supplier in zip(pdf["PRACTICE_CODE"], pdf["SUPPLIER_NAME"]):
                want_lines.append((bid, path, None if pd.isna(code) else code, None if pd.isna(supplier) else supplier))
    got_lines = [
        (r.bundle_id, r.member_path, r.practice_code, r.supplier_name)
        for r in bundle_jobs.extract_csv_scan_job(spark, tables_dir)
        .orderBy("bundle_id", "member_path", "line_no")
        .collect()
    ]
    assert got_lines == sorted(want_lines, key=lambda r: (r[0], r[1]))

    want_features = []
    for (bid, path), (_, data) in members.items():
        if path.endswith(".json"):
            for pos, f in enumerate(json.loads(data)["features"]):
                code = (f.get("properties") or {}).get("code")
                gtype = (f.get("geometry") or {}).get("type")
                want_features.append((bid, path, pos, code, gtype))
    got_features = [
        (r.bundle_id, r.member_path, r.feature_pos, r.code, r.geometry_type)
        for r in bundle_jobs.geojson_feature_scan_job(spark, tables_dir).collect()
    ]
    assert sorted(got_features, key=repr) == sorted(want_features, key=repr)
