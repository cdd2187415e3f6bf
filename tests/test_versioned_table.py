from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyward.sources.tables import create_local_table
from tallyward.storage.formats import delimited_text_format
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.versioned import VersionedTable
from tests.helpers import collect_row_counts, collect_sorted_tuples

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "table"), month_of="day")


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_table(spark, records, "value int, day date")


def test_reading_nonexistent_table_raises(reopen):
    assert not reopen().exists
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_replace_months_preserves_files_in_other_partitions(reopen, rows):
    reopen().replace(rows((1, JANUARY), (2, FEBRUARY), (3, None)), first=1)
    untouched_files = reopen().read(["2024-01", "undated"]).inputFiles()
    reopen().replace_months(rows((4, FEBRUARY)), second=2)
    table = reopen()
    assert collect_sorted_tuples(table.read(), "value", "day") == [
        (1, JANUARY),
        (3, None),
        (4, FEBRUARY),
    ]
    assert set(untouched_files) < set(table.read().inputFiles())
    assert table.properties == {"first": 1, "second": 2}


def test_failed_or_uncommitted_write_is_not_visible(reopen, rows):
    reopen().replace(rows((1, JANUARY)))
    failing_df = (
        rows((2, JANUARY))
        .repartition(1)
        .withColumn("value", F.raise_error("x").cast("int"))
    )
    with pytest.raises(SparkRuntimeException):
        reopen().replace(failing_df)
    reopen().stage(rows((3, JANUARY)))
    assert collect_sorted_tuples(reopen().read(), "value") == [(1,)]


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(reopen, rows):
    reopen().replace(rows((1, JANUARY)))
    stale_table = reopen()
    reopen().replace(rows((2, JANUARY)))
    assert collect_sorted_tuples(stale_table.read(), "value") == [(1,)]
    with pytest.raises(FileExistsError):
        stale_table.append(rows((3, JANUARY)))
    assert collect_sorted_tuples(reopen().read(), "value") == [(2,)]


def test_compaction_preserves_rows_and_reports_unused_folders(reopen, rows):
    table = reopen()
    table.append(rows((0, JANUARY), (1, FEBRUARY)))
    table.append(rows((2, FEBRUARY)))
    assert table.unused_folders() == []
    february_folders = [folder for folder in table.folders if "2024-02" in folder]
    table.compact(["2024-02"])
    assert collect_sorted_tuples(reopen().read(), "value") == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 2
    second_write_folder = february_folders[1].removesuffix("/month=2024-02")
    assert sorted(table.unused_folders()) == sorted(
        [february_folders[0], second_write_folder]
    )


def test_skewed_month_is_written_by_multiple_tasks(spark, reopen, configured):
    day = F.when(F.col("id") < 100, JANUARY).otherwise(FEBRUARY)
    with configured({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        reopen().replace(spark.range(200_000, numPartitions=8).withColumn("day", day))
    assert len(reopen().read(["2024-01"]).inputFiles()) == 1
    assert len(reopen().read(["2024-02"]).inputFiles()) == 8


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_delimited_text_round_trips_losslessly(spark, tmp_path, delimiter):
    values = [
        None,
        "",
        " ",
        "N/A",
        " é\t",
        '"',
        '""',
        'a"b',
        "a,b;c",
        "\\",
        '\\"',
        "#",
        "\0",
    ]
    values += ["a\rb", "a\r\nb", "\n", "\N{ZERO WIDTH NO-BREAK SPACE}x"]
    pairs_df = create_local_table(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    exports = ReportFolder(spark, str(tmp_path), delimited_text_format(delimiter))
    exports.publish("pairs", pairs_df)
    exports.publish("pairs", pairs_df)
    assert collect_row_counts(
        ReportFolder(spark, str(tmp_path)).read("pairs")
    ) == collect_row_counts(pairs_df)


def test_empty_delimited_report_includes_header(spark, rows, tmp_path):
    published_df = ReportFolder(spark, str(tmp_path), delimited_text_format()).publish(
        "nothing", rows()
    )
    assert (published_df.columns, published_df.count()) == (["value", "day"], 0)
    assert [Path.from_uri(file).read_text() for file in published_df.inputFiles()] == [
        "value,day\n"
    ]
