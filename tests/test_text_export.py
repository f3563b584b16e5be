"""Reading the export as tab-separated text: fields bind by header name, text stays exact."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import HANDMADE
from ledgerline.schema import EXPORT_FIELDS
from ledgerline.sources.export import read_export_text


def write(lines: list[str], newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="ledgerline-tsv-")
    with open(os.path.join(folder, "export.tsv"), "w", encoding="utf-8", newline="") as out:
        out.write(newline.join(lines) + newline)
    return folder


def as_text(fields=EXPORT_FIELDS, rows=HANDMADE) -> list[str]:
    return ["\t".join(fields)] + ["\t".join(row[f] for f in fields) for row in rows]


EXPECTED = [("Bo Lund", 10.0), ("Ana de Sousa", 8.4), ("Anabela Reis", 7.5), ("Liam O'Neil", 2.5)]


def test_empty_city_is_kept_as_empty_text(spark):
    rows = [dict(HANDMADE[2], City="")]
    line = read_export_text(spark, write(as_text(rows=rows))).collect()[0]
    assert line["City"] == ""


def test_a_line_with_a_missing_field_fails(spark):
    text = as_text()
    text[2] = "\t".join(text[2].split("\t")[:10])
    with pytest.raises(Exception):
        read_export_text(spark, write(text)).collect()


def test_lines_are_stripped_at_both_ends_only(spark):
    text = as_text()
    text[1] = "  " + text[1] + "  "
    line = read_export_text(spark, write(text)).orderBy("line_no").collect()[0]
    assert line["Name"] == "Anabela Reis"
    assert line["OrderDate"] == "20200331;20200101;20200331"
    assert line["Address"] == '"Quinta" 4, Lote 2'
