"""Property: reading in blocks equals a whole-file parse for any document and block size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dumpling.sources import dumps as D
from tests.test_xml_dumps import lines_df, whole_file

names = st.sampled_from(["Id", "PostId", "Text", "a", "B", "x:y"])
pieces = st.sampled_from(list("ab 7&<>\"';é\U0001F642") + ["&amp;", "&lt;", "&#xA;", "&#233;"])
values = st.lists(pieces, max_size=6).map("".join)


@st.composite
def documents(draw):
    """Made-up dump texts: rows with random attributes, comments, nesting, line breaks and damage."""
    parts = ["<?xml version=\"1.0\"?>", "<root>"]
    for _ in range(draw(st.integers(0, 12))):
        kind = draw(st.sampled_from(["row", "row", "row", "comment", "nested", "multiline", "text"]))
        attrs = draw(st.dictionaries(names, values, max_size=3))
        quoted = " ".join(f'{k}="{v}"' for k, v in attrs.items())
        if kind == "row":
            parts.append(f"  <row {quoted}/>")
        elif kind == "comment":
            parts.append("  <!-- note -->")
        elif kind == "nested":
            parts.append(f"  <row {quoted}><row Id=\"9\"/></row>")
        elif kind == "multiline":
            parts.append("  <row\n    " + quoted.replace(" ", "\n    ", 1) + "/>")
        else:
            parts.append("  some text")
    parts.append("</root>")
    text = "\n".join(parts)
    if draw(st.booleans()):
        cut = draw(st.integers(0, len(text)))
        text = text[:cut]
    return text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(text=documents(), size=st.integers(1, 6))
def test_reading_in_blocks_equals_whole_file(spark, text, size):
    lines = lines_df(spark, {"f.xml": text})
    recs, bad = whole_file(text)
    got_bad = [r["FirstBadLine"] for r in D.xml_malformed_check(lines, size).collect()]
    got = {r["Pos"]: dict(r["Attributes"]) for r in D.xml_row_scan(lines, size).collect()}
    if bad is None:
        assert got_bad == []
        assert got == {i + 1: r for i, r in enumerate(recs)}
    else:
        assert got == {}
        assert got_bad == [bad] or got_bad == [len(text.split("\n"))]
