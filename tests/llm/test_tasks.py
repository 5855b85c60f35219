from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from lodgelake.llm.tasks import chunk_texts, release_jvm_memory, steps, rebatch_by_key


def test_step_materializes_to_files_deleted_on_context_exit(spark):
    with steps(spark, "trial") as materialize:
        df = materialize(spark.range(3))
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 3 and files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_releases_jvm_memory_when_supported(spark):
    report = release_jvm_memory(spark)
    assert report is None or report.startswith(("Trim native heap", "Not available"))


def test_chunk_texts_preserves_content_and_order():
    texts = ["", "ab", "c" * 50, "d", ""]
    assert [
        text for chunk in chunk_texts(pa.array(texts), 4) for text in chunk.to_pylist()
    ] == texts


def test_rebatch_does_not_split_key_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, ["key"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]
