"""Landed CSV files split into byte ranges give the same records as a parser that reads them from start to end."""

from __future__ import annotations

import csv
import io
import random

import pytest

from domus import schemas as S
from domus.sources.landing import csv_records, read_landing_csv


def _made_up_file(seed: int, rows: int, end: str) -> str:
    """Records with quoted commas, quotes and line breaks; a stray quote inside an unquoted field is plain text."""
    rng = random.Random(seed)
    fields = ["a", "", "12", '"x,y"', '"say ""hi"""', f'"two{end}lines"', f'"{end}"', '5" pipe', '""', f'"a{end}{end}""b"",{end}"', "é"]
    return end.join(",".join(rng.choice(fields) for _ in range(3)) for _ in range(rows)) + rng.choice(["", end])


def _expected(text: str):
    """(line, fields) of each record that isn't an empty line, read from start to end."""
    reader, start = csv.reader(io.StringIO(text, newline="")), 1
    for record in reader:
        if record:
            yield start, record
        start = reader.line_num + 1


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_do_not_depend_on_the_ranges(spark, tmp_path, end):
    texts = {f"{i}.csv": _made_up_file(i, 60, end) for i in range(3)} | {"empty.csv": "", "one.csv": "a,b,c"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {(name, at, tuple(fields)) for name, text in texts.items() for at, fields in _expected(text)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "150b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = csv_records(spark, str(tmp_path)).collect()
            found = {(r.file_name.rsplit("/", 1)[1], r.line_no, tuple(next(csv.reader(io.StringIO(r.record, newline=""))))) for r in records}
            assert found == want and len(records) == len(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_landed_fields_keep_their_line_breaks(spark, tmp_path):
    # Made up for the test: an address of two lines, and a last record whose quote is never closed.
    folder = tmp_path / "load_date=2024-05-01"
    folder.mkdir()
    rest = ",Soho,2,1,50,10,Yes,No,1,Apartment,Gas,No Balcony,Modern,City,Wood,New,500000,abc"
    rows = [",".join(S.RAW_FILE_COLUMNS), f'"Flat 2,\n""The"" House"{rest}', "", f"1 High St{rest}", f'"2 High St{rest}', f"3 High St{rest}"]
    (folder / "a.csv").write_text("\n".join(rows), encoding="utf-8")
    found = read_landing_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.address, r.code_vivienda) for r in found if r.line_no != 6] == [
        (2, 'Flat 2,\n"The" House', "abc"), (5, "1 High St", "abc"), (7, "3 High St", "abc")]
    assert len(found) == 4 and {r.load_date for r in found} == {"2024-05-01"}
