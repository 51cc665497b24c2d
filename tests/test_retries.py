"""Test that writes are complete when every task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staylens.operators.ordering import number_rows
from staylens.sources.blobs import write_files
from tests.compare import assert_same_rows

ROW_COUNT = 60


@pytest.fixture
def unreliable(spread) -> DataFrame:
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 5)
                raise ConnectionError("the executor is gone")
            yield batch

    df = spread.range(0, ROW_COUNT, 1, 3)
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_row_numbers_have_no_gaps_or_duplicates_after_retry(unreliable, warehouse):
    published_df = warehouse.publish_table(
        "numbered", number_rows(unreliable, ["id"], "number")
    )
    assert_same_rows(published_df, [(value, value + 1) for value in range(ROW_COUNT)])


def test_retry_leaves_no_duplicate_or_partial_files(unreliable, tmp_path):
    files_df = unreliable.selectExpr(
        "id || '.txt' AS file", "binary(string(id)) AS content"
    )
    assert write_files(files_df, str(tmp_path)) == ROW_COUNT
    file_contents = {path.name: path.read_text() for path in tmp_path.glob("*.txt")}
    assert file_contents == {f"{value}.txt": str(value) for value in range(ROW_COUNT)}
