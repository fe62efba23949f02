"""End-to-end pipeline tests on a synthetic corpus with one data quality issue of each kind."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbflow.llm.plans import TOKEN_FOLDER_CONF
from kerbflow.llm.token_store import read_tokens
from kerbflow.workspace import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    prose,
    collect_sorted_tuples,
)
from tests.rows import setting

BENCHMARK_ITEM = " ".join(prose(Random(-1_000), 30))
CLEAN_DOCS = [
    (n, " ".join(prose(Random(n), 80)), "xx", "small" if n % 10 == 0 else "large")
    for n in range(100)
]
UNREADABLE_DOCS = [
    (100, None, "xx", "large"),
    (101, "", None, None),
    (102, "1234 5678", "xx", "small"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (103, CLEAN_DOCS[1][1], None, "large"),
    (104, CLEAN_DOCS[2][1].upper() + " one more", "xx", None),
]
CONTAMINATED_DOCS = [
    (105, " ".join([*prose(Random(105), 50), BENCHMARK_ITEM]), "xx", "large")
]


def tables(data_dir, documents):
    for name, schema, rows in (
        ("documents", DOCUMENT_SCHEMA, documents),
        ("benchmark", BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            table.append_column("key", pa.repeat("extra", len(rows))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def kept(monkeypatch):
    """Record the column names and document IDs returned by each pipeline stage."""
    stage_outputs = []

    def wrap_stage(stage):
        def run(spark, documents_df, data_dir):
            result_df = materialize(stage(spark, documents_df, data_dir))
            stage_outputs.append(
                (
                    result_df.columns,
                    [
                        doc_id
                        for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")
                    ],
                )
            )
            return result_df

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, wrap_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_outputs


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "shuffled"]
)
def test_each_stage_produces_expected_output(
    spark, tmp_path, monkeypatch, kept, broadcast_bytes
):
    monkeypatch.setattr("kerbflow.operators.skew._BROADCAST_BYTES", broadcast_bytes)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes),
        setting(spark, TOKEN_FOLDER_CONF, tmp_path / "tokens"),
    ):
        encoded_df = corpus_pipeline.run(
            spark,
            tables(
                tmp_path,
                CLEAN_DOCS + UNREADABLE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            ),
        )
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 100
    columns, (
        readable_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        written_ids,
    ) = zip(*kept)
    assert columns[:4] == ([*DOCUMENT_SCHEMA.names, "key"],) * 4
    assert (readable_ids, deduplicated_ids, decontaminated_ids) == (
        [0, *range(100), 103, 104, 105],
        [*range(100), 105],
        [*range(100)],
    )
    sample_counts = Counter(mixed_ids)
    assert (
        {sample_counts[doc_id] for doc_id in range(0, 100, 10)} == {4}
        and len(mixed_ids) == 100
        and written_ids == mixed_ids
    )
    token_spans = collect_sorted_tuples(encoded_df, "start", "n_tokens", "doc_id")
    assert [start for start, *_ in token_spans] == [
        0,
        *(start + length for start, length, _ in token_spans[:-1]),
    ]
    assert [doc_id for *_, doc_id in token_spans] == mixed_ids


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(tmp_path, [])).count() == 0
