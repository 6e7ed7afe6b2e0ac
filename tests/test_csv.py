import csv
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import types as T
from purchase_cadence.cli import main
from purchase_cadence.plans.sorted_export import export_sorted
from tests.building import PURCHASE_SCHEMA, make_dirty_purchases, table
from tests.comparing import index_by_key

# Synthetic test data, deliberately malformed.
DIRTY_LINES = [
    b'\xef\xbb\xbf"UserId",ItemName,OrderDate,Category,Quantity,UnitPrice',
    b'ann,"nuts, 12"" tin",2024-01-01,Pantry,2,1.5',
    b'ann, tea ,"Jan 8, 2024",Pantry',
    b"ann,tea,2024-01-09,Pantry,1,1.0,",
    b"   ",
    b"a\xffnn,caf\xc3\xa9 \xef\xbf\xbd\xe9,1/22/2024,Pantry,two,free",
    b'NA,"N/A",,Pantry,1.0,"1,5"',
    b'bo,"broken,2024-01-01',
    b"ann,tea,see slip,Pantry,-1,NaN",
    b"ann,back\\slash,2024-02-19 10:00,Pantry,+3,1e1",
]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "shop exports"
    (export_dir / "older").mkdir(parents=True)
    (export_dir / "a+b 100%.csv").write_bytes(b"\n".join(DIRTY_LINES))
    reordered_csv = (
        b"Category,OrderDate,Till,ItemName,UserId\r\nPantry,2023-12-31,7,rice,ann\r\n"
    )
    (export_dir / "older" / "till.csv.gz").write_bytes(gzip.compress(reordered_csv))
    (export_dir / "stock.csv").write_text("ItemName,userid\nrice,ann\n")
    (export_dir / "closed.csv").write_text("UserId,ItemName,OrderDate\n")
    return str(export_dir)


def csv_rows(directory):
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_sorted_export_writes_rows_in_position_order(spark, tmp_path):
    rows = make_dirty_purchases()
    exported_df = export_sorted(table(spark, PURCHASE_SCHEMA, rows), str(tmp_path))
    sort_cols = ("user_id", "category", "order_date", "line_id")
    rows.sort(key=lambda row: [(row[name] is None, row[name]) for name in sort_cols])
    written_rows = csv_rows(tmp_path / "purchases")
    assert [int(row["line_id"]) for row in written_rows] == [
        row["line_id"] for row in rows
    ]
    assert set(written_rows[0]) == set(rows[0])
    rows_by_line_id = index_by_key(exported_df, "line_id")
    assert [rows_by_line_id[row["line_id"]]["row_position"] for row in rows] == list(
        range(1, len(rows) + 1)
    )


@pytest.mark.usefixtures("spark")
def test_command_line(exports, tmp_path, capsys):
    assert main(["validate", exports]) == 1
    assert "stock.csv: lacks OrderDate, UserId" in capsys.readouterr().out
    assert main(["intervals", exports, str(tmp_path / "out"), "--strict"]) == 1
    assert "see slip" in capsys.readouterr().err
    assert main(["report", exports, str(tmp_path / "out"), "--kde-bandwidth", "1"]) == 0
    report_dir = tmp_path / "out" / "report"
    assert f"report: {report_dir}" in capsys.readouterr().out
    assert csv_rows(report_dir)[0]["n_kde_peaks"] == "4"
