"""Odd inputs that must not stop a job: malformed links, near-miss file names, phonetic text, part files."""

from __future__ import annotations

import os
from xml.etree import ElementTree
from covermap.sources.delimited import csv_member_rows
from covermap.sources.xlsx import NS_MAIN, _text_of


def test_phonetic_text_is_left_out():
    cell = ElementTree.fromstring(f'<is xmlns="{NS_MAIN[1:-1]}"><r><t>AB</t></r><rPh sb="0" eb="1"><t>zz</t></rPh></is>')
    assert _text_of(cell) == "AB"


def test_only_names_that_begin_with_the_pattern(spark):
    content = b"PUBLICATION,EXTRACT_DATE,PRACTICE_CODE,PRACTICE_NAME,PRACTICE_POSTCODE,SUB_ICB_CODE,PCN_CODE,SUPPLIER_NAME\na,b,c,d,e,f,g,h\n"
    members = spark.createDataFrame([(1, "x/regmap-2025-01.csv", content), (1, "x/old-regmap-2025-01.csv", content)], "bundle_id long, member_path string, content binary")
    assert {r["member_path"] for r in csv_member_rows(members).collect()} == {"x/regmap-2025-01.csv"}
