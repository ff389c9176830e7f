"""Typed tables straight from XML files on storage. The files are made up for the test."""

import pytest
from dumpling.sources.xmlrecords import _Parser


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_files_are_checked_without_collecting_their_records():
    text = ['<row a="1" />', "<x:row><b>two</b></x:row>", "<row>", "</row>"]
    counted, found = (_Parser("row", False, "rows", collect) for collect in (False, True))
    for parser in (counted, found):
        parser.add([1, 2, 3, 4], text)
    assert counted.count == found.count == 3
    assert counted.found == []
    assert found.take() == [(1, 1, ["a", "1"], []), (2, 2, [], ["b", "two"]), (3, 3, [], [])]
