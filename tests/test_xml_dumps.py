"""Records read in blocks against a whole-file parse, plus hand-made edge cases."""

from xml.parsers import expat

import pyarrow.parquet as pq
import pytest

from dumpling.sources import dumps as D


def lines_df(spark, files: dict[str, str]):
    rows = [(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "File string, LineNo long, Line string")


def whole_file(text: str, tag: str = "row"):
    """Parse a whole text at once: (records as attribute dicts, first error line or None)."""
    recs = []
    p = expat.ParserCreate()
    p.ordered_attributes = True

    def start(name, attrs):
        if name == tag:
            recs.append(dict(zip(attrs[::2], attrs[1::2])))

    p.StartElementHandler = start
    try:
        p.Parse(text, True)
        return recs, None
    except expat.ExpatError as e:
        return None, e.lineno


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("size", [20_000, 7, 2])
def test_row_scan_and_errors_match_whole_file_parse(spark, data_dir, scale, size):
    path = f"{data_dir}/{scale}/dump_lines.parquet"
    lines = spark.read.parquet(path)
    got_rows = {}
    for r in D.xml_row_scan(lines, size).collect():
        got_rows.setdefault(r["File"], {})[r["Pos"]] = dict(r["Attributes"])
    got_bad = {r["File"]: r["FirstBadLine"] for r in D.xml_malformed_check(lines, size).collect()}
    pdf = pq.read_table(path).to_pandas().sort_values(["File", "LineNo"])
    for f, g in pdf.groupby("File"):
        text = "\n".join(g["Line"].tolist())
        recs, bad = whole_file(text)
        if bad is not None:
            last = int(g["LineNo"].max())
            assert got_bad.get(f) in (bad, last), f
            assert f not in got_rows
        else:
            assert f not in got_bad
            assert got_rows.get(f, {}) == {i + 1: rec for i, rec in enumerate(recs)}


def test_two_records_on_a_line_entities_and_quotes(spark):
    text = '<?xml version="1.0"?>\n<posts>\n  <row Id="1" T="a &amp;lt; b&#xA;c"/><row Id=\'2\' E=""/>\n</posts>'
    out = D.xml_row_scan(lines_df(spark, {"s/Posts.xml": text}), 1).orderBy("Pos").collect()
    assert [(r["Pos"], dict(r["Attributes"])) for r in out] == [(1, {"Id": "1", "T": "a &lt; b\nc"}), (2, {"Id": "2", "E": ""})]


@pytest.mark.parametrize(
    "text,line",
    [
        ("<a>\n<row x='1'/>\n<row y='R&D'/>\n</a>", 3),  # bare ampersand
        ("<a>\n<row x='1'/>\n<row y='2'", 3),  # cut off mid-row
        ("<a>\n<row x='1'/>\n<row y='2'/>", 3),  # root never closed
        ("<a>\n<b>\n</c>\n</a>", 3),  # mismatched end tag
        ("<a>\n<row x=1/>\n</a>", 2),  # unquoted attribute
        ("<a>\n</a>\n<a/>", 3),  # second root element
    ],
)
def test_first_bad_line(spark, text, line):
    for size in (1, 2, 100):
        got = D.xml_malformed_check(lines_df(spark, {"f.xml": text}), size).collect()
        assert [(r["File"], r["FirstBadLine"]) for r in got] == [("f.xml", line)]


# Made-up damaged texts: a tag spanning lines whose damage sits past the block that opens it.
SPANNING_DAMAGE = [
    ('<?xml version="1.0"?>\n<root>\n  <row />\n  <row />\n  <row\n    Id="&#xA;a"\n'
     '    PostId="a"a" Text="&amp;"/>\n  <row Id="aaaaaa"/>\n  <row Id="a<"/>\n</root>', 7),
    ('<?xml version="1.0"?>\n<root>\n  <row />\n  <row\n    />\n  <row\n    B="&#xA;\n'
     '    " x:y="b"\'" Id="&amp;"/>\n</root>', 8),
    ("<a>\n<row/>text &\n<row/>\n</a>", 2),  # bare ampersand at the end of a block's last line
]


@pytest.mark.parametrize("text,line", SPANNING_DAMAGE)
def test_damage_inside_a_tag_that_crosses_blocks(spark, text, line):
    assert whole_file(text)[1] == line
    lines = lines_df(spark, {"f.xml": text})
    for size in (1, 2, 3, 100):
        assert [r["FirstBadLine"] for r in D.xml_malformed_check(lines, size).collect()] == [line]
        assert D.xml_row_scan(lines, size).count() == 0


def test_one_record_far_longer_than_a_block(spark):
    text = "<a>\n<row\n x='1'\n" + "\n" * 500 + " z='3'/>\n<row/>\n</a>"
    lines = lines_df(spark, {"f.xml": text, "g.xml": "<a>\n<row/>\n</a>"})
    for size in (1, 3, 10_000):
        got = D.xml_row_scan(lines, size).orderBy("File", "Pos").collect()
        assert [(r["File"], dict(r["Attributes"])) for r in got] == [("f.xml", {"x": "1", "z": "3"}), ("f.xml", {}), ("g.xml", {})]


def test_declared_entities_hold_for_all_blocks(spark):
    text = '<!DOCTYPE a [<!ENTITY e "value">]>\n<a>\n<row x="1"/>\n<row x="&e;"/>\n</a>'
    for size in (1, 100):
        got = D.xml_row_scan(lines_df(spark, {"f.xml": text}), size).orderBy("Pos").collect()
        assert [r["Attributes"]["x"] for r in got] == ["1", "value"]


def test_comments_across_blocks_hide_their_tags(spark):
    text = "<a>\n<row/>\n<!--\n<row/>\n<row/>\n-->\n<row b=1/>\n<![CDATA[\n<row/>\n]]>\n</a>"
    fine = text.replace("b=1", "b='1'")
    for size in (1, 2, 100):
        lines = lines_df(spark, {"bad.xml": text, "fine.xml": fine})
        assert sorted(map(tuple, D.tag_profile(lines, size).collect())) == [(f, t, n) for f in ("bad.xml", "fine.xml") for t, n in (("a", 1), ("row", 2))]
        assert [tuple(r) for r in D.xml_malformed_check(lines, size).collect()] == [("bad.xml", 7)]
        assert D.xml_row_scan(lines, size).count() == 2


def test_a_carriage_return_is_no_line(spark):
    text = "<a>\n<row b='1\r2'/>\n<row b='&'/>\n</a>"
    assert [r["FirstBadLine"] for r in D.xml_malformed_check(lines_df(spark, {"f.xml": text})).collect()] == [3]


def test_well_formed_files_give_no_error_rows(spark):
    text = "<?xml version='1.0'?>\n<!-- a <comment> -->\n<a>\n<row x='1'\n   y='2'/>\n<![CDATA[ <not a tag> ]]>\n</a>\n"
    for size in (1, 3):
        lines = lines_df(spark, {"f.xml": text})
        assert D.xml_malformed_check(lines, size).count() == 0
        assert [dict(r["Attributes"]) for r in D.xml_row_scan(lines, size).collect()] == [{"x": "1", "y": "2"}]


def test_nested_rows_are_separate_records_in_start_order(spark):
    text = "<r>\n<row Id='1'>\n<row Id='2'/>\n</row>\n</r>"
    out = D.xml_row_scan(lines_df(spark, {"f.xml": text}), 2).orderBy("Pos").collect()
    assert [(r["Pos"], r["Attributes"]["Id"]) for r in out] == [(1, "1"), (2, "2")]


def test_child_flatten_rules(spark):
    text = (
        "<export>\n<record id='1' kind='k'>\n<title>  t  </title>\n<tag>a</tag>\n<tag>b</tag>\n"
        "<body> lead <g>x</g> tail</body>\n</record>\n<record id='2'><title/></record>\n</export>"
    )
    out = D.xml_child_flatten(lines_df(spark, {"s/export.xml": text}), 4).orderBy("Pos").collect()
    assert [tuple(r) for r in out] == [
        ("s/export.xml", 1, "1", "k", "t", "b", "lead"),
        ("s/export.xml", 2, "2", None, "", None, None),
    ]


def test_tag_scan_child_overrides_attribute(spark):
    text = "<x>\n<record k='attr' a=' sp '><k>child</k><m>1</m><m>2</m><e/></record>\n</x>"
    out = D.xml_tag_scan(lines_df(spark, {"f.xml": text}), "record").collect()
    assert dict(out[0]["Fields"]) == {"k": "child", "a": " sp ", "m": "2", "e": ""}


def test_namespace_scan_by_local_name(spark):
    text = '<f:feed xmlns:f="urn:x">\n<f:entry f:id="7" f:kind="b"><f:title> T </f:title><f:when>w</f:when></f:entry>\n<f:entry f:id="8"/>\n</f:feed>'
    out = D.xml_namespace_scan(lines_df(spark, {"s/feed.xml": text})).orderBy("Pos").collect()
    assert [tuple(r)[1:] for r in out] == [(1, "7", "b", "T", "w"), (2, "8", None, None, None)]


def test_schema_union_first_seen_order(spark):
    text = "<r>\n<row b='1'/><row a='2' b=''/>\n<row c='3' B='x'/>\n</r>"
    out = D.schema_union(lines_df(spark, {"f.xml": text})).orderBy("ColumnNo").collect()
    assert [(r["ColumnNo"], r["Name"], r["Rows"]) for r in out] == [(1, "b", 2), (2, "a", 1), (3, "c", 1), (4, "B", 1)]


def test_preview_fills_blanks_and_respects_late_damage(spark):
    good = "<r>\n<row b='1'/><row a='2'/>\n</r>"
    late_damage = "<r>\n<row b='1'/>\n<row a='2'/>\n<row a='&'/>\n</r>"
    early_damage = "<r>\n<row b='&'/>\n<row a='2'/>\n</r>"
    lines = lines_df(spark, {"g.xml": good, "l.xml": late_damage, "e.xml": early_damage})
    out = D.xml_preview(lines, n=2).orderBy("File", "Pos", "ColumnNo").collect()
    assert [tuple(r) for r in out] == [
        ("g.xml", 1, 1, "b", "1"), ("g.xml", 1, 2, "a", ""), ("g.xml", 2, 1, "b", ""), ("g.xml", 2, 2, "a", "2"),
        ("l.xml", 1, 1, "b", "1"), ("l.xml", 1, 2, "a", ""), ("l.xml", 2, 1, "b", ""), ("l.xml", 2, 2, "a", "2"),
    ]
    with pytest.raises(ValueError):
        D.xml_preview(lines, n=0)


def test_preview_logs_files_without_records(spark, caplog):
    D.xml_preview(lines_df(spark, {"none.xml": "<r><x/></r>", "some.xml": "<r><row/></r>"}))
    assert [r.getMessage() for r in caplog.records if "none.xml" in r.getMessage()] == ["no row record in none.xml"]


def test_tag_profile_counts_complete_tags_only(spark):
    text = "<?xml version='1.0'?>\n<r>\n<!-- <row/> -->\n<row a='x > y &lt;row/&gt;'/>\n<row b='1'/>\n<p:row/>\n<row c='2"
    out = {(r["Tag"]): r["Elements"] for r in D.tag_profile(lines_df(spark, {"f.xml": text})).collect()}
    assert out == {"r": 1, "row": 2, "p:row": 1}


def test_casts(spark):
    text = "<posts>\n<row Id='007' OwnerUserId=''/>\n<row Id='-1' OwnerUserId='x'/>\n<row Id='9223372036854775808' OwnerUserId='0'/>\n<row OwnerUserId=' 5'/>\n</posts>"
    lines = lines_df(spark, {"s/Posts.xml": text})
    req = [(r["IdText"], r["IdValue"], r["Valid"]) for r in D.cast_required_int(lines).orderBy("Pos").collect()]
    assert req == [("007", 7, True), ("-1", -1, True), ("9223372036854775808", None, False), (None, None, False)]
    opt = [(r["RefText"], r["RefValue"], r["Valid"]) for r in D.cast_optional_int(lines).orderBy("Pos").collect()]
    assert opt == [("", None, True), ("x", None, False), ("0", 0, True), (" 5", None, False)]


def test_ingest_quarantines_bad_keys_and_rejects_malformed_files(spark):
    posts = "<posts>\n<row Id='007' PostTypeId='1' OwnerUserId=''/>\n<row Id='x' PostTypeId='1'/>\n<row Id='3' ParentId='y'/>\n</posts>"
    broken = "<posts>\n<row Id='1'/>\n"
    lines = lines_df(spark, {"a/Posts.xml": posts, "b/Posts.xml": broken})
    res = D.ingest_dump(lines, "posts")
    assert [(r["File"], r["Id"], r["OwnerUserId"]) for r in res.table.collect()] == [("a/Posts.xml", 7, None)]
    assert sorted((r["LineNo"], r["Reason"]) for r in res.quarantine.collect()) == [(3, "bad Id"), (4, "bad ParentId")]
    assert [(r["File"], r["FirstBadLine"]) for r in res.malformed.collect()] == [("b/Posts.xml", 3)]


def test_dump_file_summary(spark):
    text = "<r>\n<row a='1'/><row/>\n</r>"
    cut = "<r>\n<row a='1'/>\n<row"
    out = {r["File"]: tuple(r)[1:] for r in D.dump_file_summary(lines_df(spark, {"a.xml": text, "b.xml": cut})).collect()}
    assert out == {"a.xml": (3, len(text), 2, True), "b.xml": (3, len(cut), 1, False)}
