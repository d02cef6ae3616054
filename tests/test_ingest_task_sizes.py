"""Test that restoring and ingesting files keeps task sizes bounded, using synthetic files."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

from tallyguard.sources import landing
from tallyguard.sources.archive import restore_files
from tests.support import settings
from tests.test_scale import get_executed_plan
from tests.test_task_sizes import UNTUNED_CONF

TASK_ROWS = 200
NUM_FILES = 40
NUM_LINES = 2000


def make_archived_lines(spark):
    return spark.range(NUM_LINES).selectExpr(
        f"concat(id % {NUM_FILES}, '.csv') AS file_name",
        "timestamp_ntz'2024-01-01' AS landed_at",
        f"concat('header', id % {NUM_FILES}) AS header",
        "id AS line_id",
        "string(id) AS line",
    )


def test_restore_balances_whole_files_across_tasks_by_line_count(spark, tmp_path):
    folder = str(tmp_path / "landing")
    with settings(spark, UNTUNED_CONF), patch(
        "tallyguard.runtime.tuning.TASK_ROWS", TASK_ROWS
    ):
        for _ in range(2):
            restore_files(make_archived_lines(spark), folder)
    lines_by_file = {
        file: file.read_text().splitlines() for file in Path(folder).glob("*/*/part-*")
    }
    expected = [
        [f"header{i}", *map(str, range(i, NUM_LINES, NUM_FILES))]
        for i in range(NUM_FILES)
    ]
    assert sorted(lines_by_file.values()) == sorted(expected)
    lines_per_task = Counter()
    for file, lines in lines_by_file.items():
        lines_per_task[re.match(r"part-(\d+)", file.name)[1]] += len(lines)
    assert max(lines_per_task.values()) < 2 * TASK_ROWS


def test_header_extraction_does_not_sort_lines(spark, tmp_path):
    folder = str(tmp_path / "landing")
    restore_files(make_archived_lines(spark), folder)
    headers_df = landing.extract_file_headers(
        landing.with_line_number(landing.read_lines(spark, folder)), folder
    )
    assert not re.search(r"Sort \[file_path", get_executed_plan(headers_df))
    actual = [(row.file_name, row.header) for row in headers_df.collect()]
    assert sorted(actual) == sorted(
        (f"{i}.csv", f"header{i}") for i in range(NUM_FILES)
    )
