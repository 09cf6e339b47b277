"""Spreadsheet export: every line lands once, in the folder of its month, readable by the workbook reader."""

import os

import pandas as pd

from venuelens.sinks import workbooks


def test_each_distinct_text_is_formatted_once(monkeypatch):
    seen = []
    escape = workbooks.escape_controls
    monkeypatch.setattr(workbooks, "escape_controls", lambda text: seen.append(text) or escape(text))
    frame = pd.DataFrame({"item": ["a", None, "b & c"] * 100, "amount": [1.5, 2.0, None] * 100, "tags": [["x"], None, ["x", "y"]] * 100})
    rows = workbooks.sheet_rows(frame[["item", "amount"]], 2).split("</row>")
    assert sorted(seen) == ["a", "b & c"] and len(rows) == 301
    text = '<c r="A{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
    assert rows[297:300] == [
        f'<row r="299">{text.format(299, "a")}<c r="B299"><v>1.5</v></c>',
        '<row r="300"><c r="B300"><v>2.0</v></c>',
        f'<row r="301">{text.format(301, "b &amp; c")}',
    ]
    assert "['x', 'y']" in workbooks.sheet_rows(frame[["tags"]], 2)
