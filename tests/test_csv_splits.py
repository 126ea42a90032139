"""Tests that reading CSV files in splits yields the same records as a sequential read."""

import random
import re

import pytest

from fleetjolt.sources import csv_exports
from fleetjolt.sources.lines import read_lines
from tests.measuring import count_rows_per_partition

FIELDS = ["a", "b", "c"]
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
RECORD_PATTERN = re.compile(
    rf"({FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}|[^\r\n]++)(?:[\r\n]++|\Z)"
)


@pytest.fixture
def small_splits(configure, monkeypatch):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_exports, "LINES_PER_SLICE", 16)


@pytest.mark.parametrize("split_at", ["\n", "\r"])
def test_quote_state_is_preserved_across_splits(
    spark, tmp_path, small_splits, split_at
):
    # The files are synthetic, and most of their content is deliberately malformed.
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "x",
        "值",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
    ]
    file_contents = [
        "".join(rng.choices(tokens, k=size)) for size in (0, 5, 8000, 8000)
    ]
    # Any two adjacent lines could form a record, so parsing a line depends on all preceding lines.
    file_contents.append(
        "a,b,c\n" + 'x",y,"\n' + '"\n",,\n' * 300 + '",\n' * 301 + ',"\n"\n' * 200
    )
    file_contents.append('\n\na,b,c\n1,"' + "a long field\n" * 1000 + '",3\n4,"open')
    for index, text in enumerate(file_contents):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    expected = [
        (f"{index}.csv", record)
        for index, text in enumerate(file_contents)
        for record in RECORD_PATTERN.findall(text)[1:]
    ]
    assert sum("\n" in text for _, text in expected) > 300

    records_df = csv_exports.read_files(spark, str(tmp_path), FIELDS, split_at)
    assert (
        records_df.orderBy("record_id").select("file_name", "csv_text").collect()
        == expected
    )


def test_partition_size_is_bounded_by_split_size(spark, tmp_path, small_splits):
    (tmp_path / "large.csv").write_text(
        "".join(f"{line_no:09d}\n" for line_no in range(5000))
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert max(count_rows_per_partition(lines_df)) <= 3 * 1024 / 10 + 1
    assert lines_df.filter("line_no = bigint(text)").count() == 5000
