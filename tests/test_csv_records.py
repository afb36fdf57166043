"""CSV records with line breaks in quotes, found by several tasks of a file."""

import csv
import io

import numpy as np
import pytest

from diamondwx.sources.files import read_csv_inferred
from diamondwx.sources.records import csv_records

# Pieces of deliberately odd CSV texts, made up for the test.
PIECES = ['"', '""', ",", "\n", "a", "b c", ',"', '",', '"\n', '\n"', "x\n", "5"]


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of a few lines."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("40", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_records_equal_a_sequential_parser(spark, small_parts, tmp_path):
    random = np.random.default_rng(3)
    texts = {}
    for i in range(40):
        texts[f"{i}.csv"] = "".join(random.choice(PIECES, 60)).strip("\n") + "\nlast"
        (tmp_path / f"{i}.csv").write_text(texts[f"{i}.csv"])
    found = {}
    for row in csv_records(spark, [str(tmp_path)]).orderBy("file", "number").collect():
        found.setdefault(row.file.rsplit("/", 1)[1], []).append((row.number, row.record))
    for name, text in texts.items():
        reader = csv.reader(io.StringIO(text))
        ends = [0, *(reader.line_num for _ in reader)]
        lines = text.split("\n")
        assert found[name] == [(n, "\n".join(lines[a:b])) for n, (a, b) in enumerate(zip(ends, ends[1:]), 1)], text


def test_quoted_line_breaks_load_from_many_parts(spark, small_parts, tmp_path):
    rows = [(f'two\nlines, {i} "quoted"' if i % 3 else f"one {i}", i, "NULL" if i % 5 else "2.5") for i in range(200)]
    with open(tmp_path / "broken.csv", "w", newline="") as file:
        csv.writer(file).writerows([("Note\ntext", "Runs", "Temp"), *rows])
    (tmp_path / "plain.csv").write_text('runs,temp\n900,1\n901,"3"\n')
    frame = read_csv_inferred(spark, str(tmp_path))
    assert frame.columns == ["note_text", "runs", "temp"] and dict(frame.dtypes)["runs"] == "bigint"
    expected = {(note, runs, None if temp == "NULL" else 2.5) for note, runs, temp in rows}
    assert {tuple(row) for row in frame.collect()} == expected | {(None, 900, 1.0), (None, 901, 3.0)}
    assert csv_records(spark, [str(tmp_path / "broken.csv")]).where("number > 1").count() == 200
