"""Tests that a task's Python memory usage does not grow with the size of its synthetic input."""

import re
import tracemalloc

import pyarrow as pa
import pytest

from staylens.sources import blocks
from staylens.sources.blobs import list_files
from tests.compare import assert_same_rows
from tests.samples import to_csv, listing, zipped

MEGABYTE = 1 << 20


@pytest.fixture
def limit_tasks_to(spark, monkeypatch):
    """Return a function that makes `mapInArrow` tasks fail above a peak Python memory limit."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def set_memory_limit(max_bytes: int) -> None:
        def patched_map_in_arrow(df, func, schema):
            def traced_func(batches):
                # Warm up Arrow so that its lazy imports do not count towards the limit.
                pa.array([0])
                tracemalloc.start()
                try:
                    yield from func(batches)
                    _, peak_bytes = tracemalloc.get_traced_memory()
                finally:
                    tracemalloc.stop()
                if peak_bytes > max_bytes:
                    raise MemoryError(f"a task held {peak_bytes} bytes")

            return original_map_in_arrow(df, traced_func, schema)

        monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)

    return set_memory_limit


def test_zip_decompression_uses_one_python_worker_per_task(spark, tmp_path, capsys):
    blocks.zip_folder_blocks(spark, str(tmp_path)).explain()
    stages = re.split(r"\bExchange\b", capsys.readouterr().out)
    assert max(stage.count("MapInArrow") for stage in stages) == 1


def test_large_zip_with_multibyte_characters_uses_bounded_memory(
    spark, tmp_path, limit_tasks_to
):
    text = to_csv([listing(1, name="Loft " * 50 + "\N{HOUSE BUILDING}")] * 30_000)
    (tmp_path / "1.zip").write_bytes(zipped(text))
    limit_tasks_to(5 * MEGABYTE)
    block_table = blocks.zip_folder_blocks(spark, str(tmp_path), MEGABYTE).toArrow()
    assert block_table.num_rows > 5
    assert "".join(block_table.sort_by("block_no")["text"].to_pylist()) == text


@pytest.mark.parametrize("suffix", ["csv", "zip"])
def test_detects_invalid_utf8_at_end_of_large_block(spark, tmp_path, suffix):
    text = "a" + "\N{HOUSE BUILDING}" * 100_000
    # Deliberately invalid UTF-8: a truncated character, a surrogate and an overlong encoding.
    endings = {
        "sound": b"",
        "cut": b"\xf0\x9f",
        "surrogate": b"\xed\xa0\x80",
        "long": b"\xc0\xaf",
    }
    for name, ending in endings.items():
        content = text.encode() + ending
        (tmp_path / name).write_bytes(zipped(content) if suffix == "zip" else content)
    reader = blocks.zip_folder_blocks if suffix == "zip" else blocks.csv_folder_blocks
    expected = [(name, 0, None if ending else text) for name, ending in endings.items()]
    assert_same_rows(reader(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("inside", ["", "sub/folder/"])
def test_list_files_uses_bounded_memory_for_many_files(
    spark, tmp_path, limit_tasks_to, inside
):
    file_sizes = {f"{inside}{i}.zip": i % 3 for i in range(20_000)}
    (tmp_path / inside / "empty").mkdir(parents=True)
    (tmp_path / inside / "dangling").symlink_to("nowhere")
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    limit_tasks_to(2 * MEGABYTE)
    assert_same_rows(list_files(spark, str(tmp_path)).drop("path"), file_sizes.items())
