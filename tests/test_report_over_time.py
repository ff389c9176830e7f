"""Updating a written report, and repairing damaged dump files."""

import re
from xml.parsers import expat

from dumpling.jobs import NEWER_DUMP
from dumpling.plans.report import full_question_report
from dumpling.plans.report_update import read_updated_report, update_report, write_report_before
from dumpling.sources.tables import Forum


def test_updated_report_equals_a_new_one_and_stays(spark, data_dir, tmp_folder):
    forum = Forum.load(spark, f"{data_dir}/sf0.001")
    rows = lambda df: sorted(map(repr, df.collect()))
    path, wanted = f"{tmp_folder}/report", rows(full_question_report(forum))
    write_report_before(forum, path, NEWER_DUMP)
    assert rows(read_updated_report(spark, path)) != wanted
    changes = rows(update_report(forum, path, NEWER_DUMP))
    assert changes and rows(read_updated_report(spark, path)) == wanted
    assert rows(update_report(forum, path, NEWER_DUMP)) == changes
    assert rows(read_updated_report(spark, path)) == wanted


# Made-up damaged files.
DAMAGED = {
    "a.xml": "<p>\n<row Id='1' T=' &lt;x&gt; \n\t'/> & <row a=1/><row b='>'>text</row>\n<rows/><row\n c=''\n/>\n<row/>\n<row d='&nbsp;'/>\n<row x:y='1' x:y='2'/>\n<!-- <row e='in a comment'/> -->\n<row f='cut",
    "b.xml": "<p>\n" + "<row Id='1'/>\n" * 30 + "</q>",
    "fine.xml": "<p><row/></p>",
}


def plain_repair(text):
    """Records of one text, found one after another."""
    found = []
    for start in re.finditer(r"<row(?=[\s/>])", text):
        piece = text[start.start() : (text.find("<", start.start() + 1) + 1 or len(text) + 1) - 1]
        tag, values = re.match(r"""<row(?:[^>"']|"[^"]*"|'[^']*')*>""", piece), []
        parser = expat.ParserCreate()
        parser.StartElementHandler = lambda _, attributes, values=values: values.append(attributes)
        try:
            parser.Parse(tag[0] if tag[0].endswith("/>") else tag[0] + "</row>", True)
        except (expat.ExpatError, TypeError):
            values = [None]
        found.append((len(found) + 1, text.count("\n", 0, start.start()) + 1, values[0]))
    return found
