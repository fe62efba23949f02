"""Tests that Python workers add little executor memory overhead and release memory when tasks finish."""

import os
import re
import tracemalloc
from pathlib import Path
from random import Random

import pyarrow as pa

from kerbflow.llm import language_id
from kerbflow.llm.batches import MEGABYTE, map_batches
from tests.llm.corpus import DOCUMENT_SCHEMA, create_df, prose


def test_worker_releases_memory_after_task_finishes(spark):
    def get_anon_rss_bytes(pid):
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def allocate(batches):
        list(batches)
        pid = os.getpid()
        baseline_rss = pa.array([get_anon_rss_bytes(pid)])
        arrays = [pa.repeat(1, MEGABYTE // 8) for _ in range(300)]
        yield pa.record_batch(
            {
                "pid": [pid],
                "before": baseline_rss,
                "taken": [sum(array.nbytes for array in arrays)],
            }
        )

    metrics_df = map_batches(
        spark.range(1, numPartitions=1), allocate, "pid long, before long, taken long"
    )
    ((pid, baseline_rss, allocated_bytes),) = metrics_df.collect()
    assert (
        allocated_bytes >= 300 * MEGABYTE
        and get_anon_rss_bytes(pid) - baseline_rss < 60 * MEGABYTE
    )


def test_language_prediction_peak_memory_is_bounded_relative_to_batch_size(
    spark, monkeypatch
):
    text = " ".join(prose(Random(0), 270))
    documents_df = create_df(spark, DOCUMENT_SCHEMA, [(1, text, "xx")])
    model = language_id.train_language_model(documents_df)
    monkeypatch.setattr(
        language_id, "map_batches", lambda df, function, schema: function
    )
    predict = language_id._predict(documents_df, model)
    batch = pa.record_batch({"key": range(3000), "text": [text] * 3000})

    tracemalloc.start()
    try:
        predictions = pa.Table.from_batches(predict([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predictions["lang_pred"].to_pylist() == ["xx"] * 3000
    assert peak_bytes < 6 * batch.nbytes
