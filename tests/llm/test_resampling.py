"""Test importance resampling: accuracy on unlabelled documents and the sampling distribution."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, log, max_by

from patronage.llm import queries
from patronage.llm.copies import distinct_texts
from patronage.llm.corpus import deduplicate_as_utf8, read_corpus_table
from patronage.llm.resampling import gumbel_noise, resample
from tests.llm.support import collect_by_doc_id, make_documents, prose, table


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", target="bool")


def kept(df):
    return {doc_id for doc_id, row in collect_by_doc_id(df).items() if row.kept}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels for the first half. Every fifth text is synthetic junk."""
    texts = [
        prose(i) if i % 5 else prose(i).upper().replace(" ", "!! ") for i in range(200)
    ]
    return make_documents(spark, texts), labels(
        spark, [(i, i % 5 > 0) for i in range(100)]
    )


def test_gumbel_sampling_is_proportional_to_weights(spark):
    weight = col("doc_id") % 3 + 1
    keys_df = (
        spark.range(90_000)
        .toDF("doc_id")
        .withColumn("key", log(weight) + gumbel_noise(0))
    )
    sampled_df = keys_df.groupBy(floor(col("doc_id") / 3)).agg(
        max_by(weight, "key").alias("won")
    )
    frequencies = {
        value: count / 30_000
        for value, count in sampled_df.groupBy("won").count().collect()
    }
    assert frequencies == pytest.approx({1: 1 / 6, 2: 2 / 6, 3: 3 / 6}, abs=0.01)


def test_selects_clean_documents_by_default(corpus):
    assert kept(resample(*corpus)) == {i for i in range(200) if i % 5}
    assert kept(resample(*corpus, max_labelled=60)) == {i for i in range(200) if i % 5}


def test_rejects_otherwise_clean_text_with_repeated_toxic_word(spark):
    """Every fifth text contains a synthetic toxic word twice among its 120 words."""
    texts = [prose(i) if i % 5 else f"zzork {prose(i)} zzork" for i in range(400)]
    labels_df = labels(spark, [(i, i % 5 > 0) for i in range(200)])
    assert kept(resample(make_documents(spark, texts), labels_df)) == {
        i for i in range(400) if i % 5
    }


def test_keeps_short_text_with_single_toxic_word(spark):
    """The last two texts contain a synthetic toxic word once and twice among 60 words."""
    texts = [prose(i) if i % 5 else f"zzork {prose(i)} zzork" for i in range(400)]
    texts += [f"{prose('short', 60)} zzork", f"zzork {prose('short', 60)} zzork"]
    labels_df = labels(spark, [(i, i % 5 > 0) for i in range(200)])
    assert kept(resample(make_documents(spark, texts), labels_df)) & {400, 401} == {400}


def test_toxic_duplicates_do_not_affect_other_documents(spark):
    """The toxic word is synthetic. Duplicates of text 0, half labelled, are a third of the rows."""
    texts = [prose(i) if i % 5 else f"zzork {prose(i)} zzork" for i in range(400)]
    label_rows = [(i, i % 5 > 0) for i in range(200)]
    baseline = collect_by_doc_id(
        resample(make_documents(spark, texts), labels(spark, label_rows))
    )
    label_rows += [(i, False) for i in range(400, 500)]
    actual = collect_by_doc_id(
        resample(
            make_documents(spark, texts + texts[:1] * 200), labels(spark, label_rows)
        )
    )
    assert all(
        actual[doc_id].log_weight == row.log_weight for doc_id, row in baseline.items()
    )
    assert len(actual) == 600
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {
        i for i in range(400) if i % 5
    }


def test_toxic_near_duplicates_do_not_penalize_benign_words(spark):
    """The toxic word is synthetic. Text 400 is clean but has five words of the duplicated text."""
    texts = [prose(i) if i % 5 else f"zzork {prose(i)} zzork" for i in range(400)]
    texts.append(" ".join([prose("clean"), *sorted(prose(0).split(), key=len)[-5:]]))
    texts += [f"{texts[0]} {i}" for i in range(200)]
    label_rows = [(i, i % 5 > 0) for i in range(200)] + [
        (i, False) for i in range(401, 501)
    ]
    sampled_ids = kept(
        resample(make_documents(spark, texts), labels(spark, label_rows))
    )
    assert sampled_ids == {i for i in range(400) if i % 5} | {400}


def test_rejects_long_text_with_toxic_passage_at_any_position(spark):
    """Of the four long texts at the end, all but the first contain the synthetic toxic word."""
    texts = [prose(i) if i % 5 else f"zzork {prose(i)} zzork" for i in range(400)]
    words = prose("long", 20_000).split()
    passage = " zzork ".join(map(prose, "abcdefgh", [20] * 8))
    texts.append(" ".join(words))
    texts += [" ".join([*words[:i], passage, *words[i:]]) for i in (0, 10_200, 20_000)]
    labels_df = labels(spark, [(i, i % 5 > 0) for i in range(200)])
    assert kept(resample(make_documents(spark, texts), labels_df)) & {
        400,
        401,
        402,
        403,
    } == {400}


def test_distinct_texts_removes_duplicates(spark):
    texts = [f"text {i % 300}" for i in range(450)] + [""] * 3
    actual = distinct_texts(deduplicate_as_utf8(make_documents(spark, texts))).collect()
    assert sorted(bytes(row.utf8).decode() for row in actual) == sorted(set(texts))


def test_sample_has_requested_size_regardless_of_partitioning(corpus):
    docs, labels_df = corpus
    actual = collect_by_doc_id(resample(docs, labels_df, keep=80))
    assert sorted(row["rank"] for row in actual.values() if row.kept) == list(
        range(1, 81)
    )
    assert (
        collect_by_doc_id(resample(docs.repartition(7), labels_df, keep=80)) == actual
    )


def test_seed_breaks_ties_between_equal_weights(spark):
    docs = make_documents(spark, [prose("same")] * 40)
    labels_df = labels(spark, [(0, True)])
    sample_a, sample_b = (
        kept(resample(docs, labels_df, keep=20, seed=seed)) for seed in (0, 1)
    )
    assert len(sample_a) == len(sample_b) == 20 and 4 <= len(sample_a & sample_b) <= 16


def test_handles_edge_case_and_empty_input(spark, odd, nothing):
    edge_case_labels_df = labels(
        spark, [(4, True), (4, True), (5, None), (None, False), (99, False)]
    )
    for labels_df in (edge_case_labels_df, labels(spark, [])):
        actual = collect_by_doc_id(resample(odd, labels_df))
        assert len(actual) == 9
        assert {doc_id for doc_id, row in actual.items() if not row.kept} == {0, 1, 2}
        assert (
            actual[0].log_weight is None
            and actual[4].log_weight == actual[5].log_weight
        )
    assert resample(nothing, edge_case_labels_df).collect() == []


def test_accuracy_on_held_out_labels(spark, shop):
    targets_df = queries.read_quality_targets(spark, shop)
    is_train = col("doc_id") % 3 > 0
    sampled_ids = kept(
        resample(read_corpus_table(spark, shop), targets_df.filter(is_train))
    )
    held_out = read_corpus_table(spark, shop, "labels").filter(~is_train).collect()
    assert (
        np.mean(
            [
                row.doc_id in sampled_ids
                for row in held_out
                if row.quality and not row.toxic
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([row.doc_id in sampled_ids for row in held_out if not row.quality])
        <= 0.1
    )
    assert np.mean([row.doc_id in sampled_ids for row in held_out if row.toxic]) <= 0.5


def test_quality_selection_query(spark, shop):
    actual = collect_by_doc_id(queries.quality_selection(spark, shop))
    assert len(actual) == read_corpus_table(spark, shop).count()
    assert 0.7 < np.mean([row.kept for row in actual.values()]) < 0.92
