import csv
import random
from datetime import UTC, datetime
from math import inf
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapline import cli
from tapline.jobs import layers, run_reports
from tapline.session import map_concurrently
from tapline.sources import csv_files, files, schemas, scratch
from tapline.sources.csv_records import MAX_RECORD_LINES, Export
from tapline.sources.inputs import Inputs
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.template import find_template
from tests.support import (
    assert_same_rows,
    recorded_tasks,
    collect_rows,
    make_sale,
    make_sales_df,
    session_settings,
    table,
)

# Synthetic CSV input with deliberately malformed records.
MESSY_CSV_LINES = [
    "Outlet_ID,Year,Month,Distributor_ID,SKU_ID,Volume_Liters,Total_Bill_Value",
    '"OUT_1", 2024 ,+1, D ,"PROMO, 6 x 1 ""l""",1.5e1,  912.40',
    "",
    '#N/A,Jan,1.0,"NULL",na,"12,5",1e999',
    "OUT_2,2024",
    'OUT_3,2024,1,"a,b,c,d,e"',
    "OUT_4,2024,1,D,S,1,2,resent",
    "OUT_5,2024,1,D,S,1,2,",
    ",,,,,,",
]
MESSY_ROWS = [
    ("OUT_1", 2024, 1, " D ", 'PROMO, 6 x 1 "l"', 15.0, 912.4),
    (None, None, None, None, "na", None, None),
    ("OUT_2", 2024, None, None, None, None, None),
    ("OUT_3", 2024, 1, "a,b,c,d,e", None, None, None),
    (None,) * 7,
]


def read_csv_lines(directory):
    part_files = sorted(Path(directory).glob("*.csv"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_sales_files_casts_types_and_isolates_corrupt_records(
    lake, tmp_path, line_end
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(line_end.join(MESSY_CSV_LINES), newline="")
    assert_same_rows(layers.load_sales_files(str(tmp_path / "in"), lake), MESSY_ROWS)
    corrupt_df = lake.read("set_aside", "transactions").select(
        csv_files.CORRUPT_RECORD_COLUMN
    )
    assert_same_rows(corrupt_df, [(MESSY_CSV_LINES[6],), (MESSY_CSV_LINES[7],)])


def test_corrupt_records_are_detected_regardless_of_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(MESSY_CSV_LINES))
    scanned = layers.scan_sales_files(spark, str(tmp_path))
    assert csv_files.select_parsed_rows(scanned).count() == len(MESSY_ROWS)
    assert_same_rows(
        csv_files.select_parsed_rows(scanned).select("year"),
        [row[1:2] for row in MESSY_ROWS],
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NA",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '",',
        "\\",
        "#x",
        "\x00",
        "é😀",
    ]
    amounts = [None, inf, 0.1 + 0.2, 1e-300]
    timestamp = datetime(2025, 1, 1, 1, 2, 3, 456_789, tzinfo=UTC)
    rows = [(text, amount, timestamp, text) for text in texts for amount in amounts]
    original = table(
        spark, "first string, amount double, at timestamp, last string", rows
    )
    csv_files.write_csv(original, str(tmp_path / "out"))
    reloaded = csv_files.read_written_csv(spark, str(tmp_path / "out"), original.schema)
    assert sorted(collect_rows(reloaded), key=repr) == sorted(
        collect_rows(original), key=repr
    )


def test_ingest_infers_schema_from_all_values(spark, lake, tmp_path):
    lines = ["1;2;3;;1;1d", "NA;2.5; é ;;-Infinity;1", " 3;NULL;;;1e2;2"]
    (tmp_path / "any.csv").write_text(
        "\n".join(["n;size.l;name;none;big;N", *lines]), "latin-1"
    )
    path_args = ["--input", str(tmp_path / "any.csv"), "--output", lake.root]
    cli.main(["ingest", *path_args, "--separator", ";", "--encoding", "latin-1"])
    df = lake.read("bronze", "any")
    expected_types = ["bigint", "double", "string", "string", "double", "string"]
    assert df.dtypes == list(
        zip(["n", "size.l", "name", "none", "big", "N_6"], expected_types)
    )
    assert collect_rows(df) == [
        (1, 2.0, "3", None, 1.0, "1d"),
        (None, 2.5, " é ", None, -inf, "1"),
        (3, None, None, None, 100.0, "2"),
    ]


def test_files_with_different_headers_are_merged_by_column_name(spark, lake, tmp_path):
    header_prefix = ",".join(schemas.LINE_COLUMNS[:5])
    file_contents = {
        "new/a.csv": f'{header_prefix},volume_liters,total_bill_value\nA,2024,1,D,"a\rb",10,2500\n',
        "new/b.csv": f"{header_prefix},Total_Bill_Value,file_path,Volume_Liters\nB,2024,1,D,S,2500,x,10\n",
        "old.csv": f"{header_prefix},volume_liters,total_bill_value,a.b `c\n".replace(
            ",", ";"
        )
        + 'C;2024;1;D;"€;\né";10;2500;1,5\nD;2024;1;D;S;10;2500;too;many\n',
    }
    (tmp_path / "new").mkdir()
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text, "cp1252", newline="")
    exports = {"transactions": [Export("new"), Export("old.csv", ";", "cp1252")]}
    reader = Inputs(
        spark, str(tmp_path), exports=exports, set_aside_folder=str(tmp_path / "aside")
    )
    expected = [
        ("A", 2024, 1, "D", "a\rb", 10.0, 2500.0, None, None),
        ("B", 2024, 1, "D", "S", 10.0, 2500.0, "x", None),
        ("C", 2024, 1, "D", "€;\né", 10.0, 2500.0, None, "1,5"),
    ]

    layers.build_bronze(reader, lake, ["transactions"])
    assert lake.read_as_delivered("transactions").columns[7:] == ["file_path", "a.b `c"]
    assert_same_rows(lake.read_as_delivered("transactions"), expected)
    assert lake.read("set_aside", "transactions").count() == 1
    assert_same_rows(
        reader.read("transactions"), [(*row[:7], None) for row in expected]
    )
    assert spark.read.parquet(*map(str, (tmp_path / "aside").iterdir())).count() == 1
    loaded_df = layers.load_sales_files(str(tmp_path / "new"), lake)
    assert_same_rows(loaded_df, [row[:8] for row in expected[:2]])


@pytest.mark.parametrize(
    "pieces", ["ab", ["a", "\n", "\r\n", "\n\n", '"', '",', ',"', "\r"]]
)
def test_single_file_is_split_across_tasks_regardless_of_field_content(
    spark, lake, tmp_path, pieces
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(1200)]
    rows = [(texts[n], n, 1, "D", texts[-n], 1.0, 2.0) for n in range(1200)]
    with (tmp_path / "transaction_history.csv").open("w", newline="") as file:
        csv.writer(file).writerows([schemas.LINE_COLUMNS, *rows])
    small_partitions = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 1500}
    )
    with small_partitions, recorded_tasks(spark, tmp_path) as tasks:
        layers.build_bronze(Inputs(spark, str(tmp_path)), lake, ["transactions"])
    assert_same_rows(lake.read_as_delivered("transactions"), rows)
    assert sum(0 < task["Input Metrics"]["Records Read"] < 300 for task in tasks) > 40


def test_unbalanced_quotes_do_not_corrupt_other_records(spark, tmp_path):
    valid_lines = [f"OUT_{n},7,80" for n in range(2 * MAX_RECORD_LINES)]
    unclosed_quote_line = '"open,1,1'
    header = "outlet_id,latitude,longitude"
    lines = [
        '5" wide,1,1',
        'wide 5",1,1',
        unclosed_quote_line,
        *valid_lines[:-1],
        'shut",1,1',
        unclosed_quote_line,
        valid_lines[-1],
    ]
    (tmp_path / "outlet_coordinates.csv").write_text("\n".join([header, *lines]))
    df = Inputs(spark, str(tmp_path)).read("coordinates")
    assert (df.count(), df.filter("latitude = 7").count()) == (
        len(lines),
        len(valid_lines),
    )


@pytest.mark.parametrize(
    "dialect", [(",", "utf-16"), (",", "shift_jis"), ("", "utf-8")]
)
def test_non_splittable_csv_dialects_are_rejected(dialect):
    with pytest.raises(ValueError):
        Export("any.csv", *dialect)


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "Holiday_Type,Note,Date,Holiday_Name\nTrade,x,2024,N/A\n"
    )
    (tmp_path / "transaction_history.csv").write_text("\n".join(MESSY_CSV_LINES[:2]))
    reader = Inputs(spark, str(tmp_path), {"holidays": "days.csv"})
    assert collect_rows(reader.read("holidays")) == [("2024", None, "Trade")]
    assert collect_rows(reader.read("transactions")) == [(*MESSY_ROWS[0], None)]


def test_reads_spreadsheet_export_with_multiline_field(spark, lake, tmp_path):
    lines = [
        "Outlet_ID,Outlet_Size,Cooler_Count,Outlet_Type",
        'a,,1,"x\ny"',
        "",
        "b,S,1,K,extra",
        "c",
    ]
    (tmp_path / "outlet_master.csv").write_text(
        "\r\n".join(lines), "utf-8-sig", newline=""
    )
    layers.build_bronze(Inputs(spark, str(tmp_path)), lake, ["outlet_master"])
    expected = [("a", None, "1", "x\ny"), ("c", None, None, None)]
    assert_same_rows(lake.read("bronze", "outlet_master"), expected)
    assert lake.read("set_aside", "outlet_master").count() == 1


def test_missing_inputs_and_columns_raise_before_any_write(spark, lake, tmp_path):
    (tmp_path / "transaction_history.csv").write_text(
        "Outlet_ID,Year\nOUT_00001,2024\n"
    )
    reader = Inputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="outlet_master"):
        layers.build_bronze(reader, lake)
    assert not Path(lake.root).exists()
    with pytest.raises(ValueError, match="sku_id"):
        reader.read("transactions")


def test_bronze_preserves_all_values_except_null_tokens(spark, lake, tmp_path):
    unchanged_rows = [
        make_sale(),
        make_sale(),
        make_sale(outlet_id=' é, "x" ', volume_liters=-inf),
        (None,) * 8,
    ]
    input_rows = [
        *unchanged_rows,
        make_sale(sku_id="NA", total_bill_value=float("nan")),
    ]
    csv_files.write_csv(
        make_sales_df(spark, input_rows), str(tmp_path / "transaction_history.csv")
    )
    layers.build_bronze(Inputs(spark, str(tmp_path)), lake, ["transactions"])
    expected = [*unchanged_rows, make_sale(sku_id=None, total_bill_value=None)]
    assert_same_rows(lake.read("bronze", "transactions"), expected)
    report = {
        row[1]: row[2:]
        for row in collect_rows(
            run_reports.profile_bronze_columns(lake, ["transactions"])
        )
    }
    assert (report["sku_id"], report["year"]) == ((5, 8, 2, 18), (5, 8, 1, None))


def test_find_template_uses_first_matching_file_and_outlet_column(spark, tmp_path):
    def read_template_outlet_ids():
        template = find_template(spark, str(tmp_path))
        return [row["outlet_id"] for row in template.orderBy("position").collect()]

    assert find_template(spark, str(tmp_path)) is None
    (tmp_path / "submission_template.csv").write_text(
        'n,My.OUTLET,outlet_note\n1,B,"x\ny"\n2, A,\n'
    )
    assert read_template_outlet_ids() == ["B", " A"]
    (tmp_path / "test.csv").write_text("shop,n\nZ,1\nY,2\n")
    assert read_template_outlet_ids() == ["Z", "Y"]


def test_quarantine_handles_overwrite_append_and_empty_input(spark, lake):
    record = ("OUT_1", None, "", " Grocry ", "null_mandatory_field", "outlet_master")
    rejects_df = table(spark, schemas.REJECTED["outlet_master"], [record])
    empty_df = rejects_df.filter(F.col("outlet_id") == "")

    def quarantine_and_read(df, append=False):
        lake.quarantine(df, "outlet_master", append)
        return collect_rows(lake.read("rejected", "outlet_master"))

    assert (
        quarantine_and_read(empty_df)
        == quarantine_and_read(empty_df, append=True)
        == []
    )
    assert not lake.exists("rejected", "outlet_master")
    assert (
        quarantine_and_read(rejects_df) == quarantine_and_read(rejects_df) == [record]
    )
    assert read_csv_lines(lake.path("rejected", "outlet_master")) == [
        "outlet_id,outlet_size,cooler_count,outlet_type,__reject_reason__,__source_dataset__",
        'OUT_1,,"", Grocry ,null_mandatory_field,outlet_master',
    ]
    assert quarantine_and_read(rejects_df, append=True) == [record] * 2
    assert quarantine_and_read(empty_df) == []


def test_interrupted_rewrite_recovers_without_data_loss(spark, lake, monkeypatch):
    stored = lake.write(spark.range(3), "gold", "numbers")

    def write_partially_then_fail(self, rows, layer, name, whole):
        rows.limit(1).write.parquet(self.path(layer, name), mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lakehouse, "write", write_partially_then_fail)
        lake.rewrite(stored.select((F.col("id") + 10).alias("id")), "gold", "numbers")
    assert_same_rows(
        lake.read_for_update("gold", "numbers", stored.schema), [(10,), (11,), (12,)]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    stored = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in stored.inputFiles()
    )


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            map_concurrently(
                spark, scratch.materialize, [spark.range(2), spark.range(3)]
            )
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert scratch.materialize_with_cleanup(spark, compute).count() == 5
    assert not any(
        files.exists(spark, path) for df in intermediate_dfs for path in df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
