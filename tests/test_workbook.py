"""The workbook sink: parts, header rows, exact text and the cell size limit."""

import os
import zipfile

import pytest

from dumpling.plans import export as X


def test_round_trip_with_awkward_text(spark, tmp_folder):
    # Made-up cells for the test: control characters, escapes, markup and formula-like text.
    texts = ["=1+2", "a\r\nb\tc", "<b>&amp;</b>", "_x0041_ literal", "\x01\x1f", "emoji \U0001F642", " spaces ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "Id long, Text string").repartition(3)
    out = os.path.join(tmp_folder, "wb")
    X.write_workbooks(df, out, max_rows_per_part=2)
    parts = sorted(n for n in os.listdir(out) if n.endswith(".xlsx"))
    assert len(parts) >= 5
    for n in parts:
        with zipfile.ZipFile(os.path.join(out, n)) as z:
            sheet = z.read("xl/worksheets/sheet1.xml").decode()
            assert '<row r="1"><c r="A1" t="inlineStr"><is><t xml:space="preserve">Id</t>' in sheet
            assert "<f>" not in sheet
    back = sorted(tuple(r) for r in X.read_workbooks(spark, out, ["Id", "Text"]).collect())
    assert back == sorted([(str(i), t) for i, t in enumerate(texts)] + [("99", "")])


def test_cell_over_limit_fails(spark, tmp_folder):
    df = spark.createDataFrame([("x" * 32_768,)], "Text string")
    with pytest.raises(Exception, match="32767|characters"):
        X.write_workbooks(df, os.path.join(tmp_folder, "big"))


def test_existing_parts_are_never_overwritten(spark, tmp_folder):
    df = spark.createDataFrame([("a",)], "Text string")
    out = os.path.join(tmp_folder, "wb")
    X.write_workbooks(df, out)
    with pytest.raises(Exception):
        X.write_workbooks(df, out)
