"""Test the pipeline on a corpus with injected cases. The junk and email address are synthetic."""

from functools import partial

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import collect_by_doc_id, make_documents, prose, table

BENCHMARK_ITEM = prose("item", 30)
JUNK_DOC_IDS = set(range(0, 100, 5))
COPY, NEAR_COPY, LEAK, PRIVATE, NULL = range(100, 105)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        prose(i).replace(" ", " | " if i in JUNK_DOC_IDS else " ") for i in range(100)
    ]
    texts += [prose(1), f"{prose(2)} ba", f"{prose(102)} {BENCHMARK_ITEM}"]
    texts += [f"{prose(103)} a@example.org", None]
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    labels = [(i, int(i not in JUNK_DOC_IDS), 0) for i in range(60)]
    tables = {
        "documents": make_documents(spark, texts).withColumns(extra_columns),
        "labels": table(spark, labels, doc_id="int64", quality="int32", toxic="int32"),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, folder, monkeypatch):
    results = []

    def record_input_and_run(stage, session, docs, data_dir):
        results.append(docs)
        return stage(session, docs, data_dir)

    stages = [
        (name, partial(record_input_and_run, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    results.append(corpus_pipeline.run(spark, folder))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    snapshots = [collect_by_doc_id(result) for result in results]
    removed = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert removed == [JUNK_DOC_IDS | {NULL}, {COPY, NEAR_COPY}, {LEAK}, set(), set()]
    (redacted_row,) = set(snapshots[4].values()) - set(snapshots[0].values())
    assert redacted_row == (PRIVATE, f"{prose(103)} [EMAIL]", None, len(prose(103)) + 8)


@pytest.mark.parametrize(
    ("place", "removed"), [(0, {0, 1, 2}), (1, {5}), (2, set()), (3, set()), (4, set())]
)
def test_stage_handles_edge_case_and_empty_input(
    spark, odd, nothing, tmp_path, place, removed
):
    empty_labels_df = table(spark, [], doc_id="int64", quality="int32", toxic="int32")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    nothing.toDF("item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    _, stage = corpus_pipeline.STAGES[place]
    rows = stage(spark, odd, str(tmp_path)).collect()
    assert {row.doc_id for row in rows} == {*range(8), -(2**63)} - removed
    if place < 4:
        assert len(rows) == 9 - len(removed) and set(rows) <= set(odd.collect())
    assert stage(spark, nothing, str(tmp_path)).collect() == []
