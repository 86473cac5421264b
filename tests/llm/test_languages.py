"""Test language identification on held-out texts, and Viterbi decoding against brute force."""

import zlib
from itertools import product

import numpy as np
import pytest

from patronage.llm import arrays, queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.languages import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import collect_by_doc_id, make_documents, prose, table

# Synthetic languages. Text built from the default syllables of `prose` is labelled "ba".
SYLLABLES = {"su": "su tu vu sy ty vy ss uy".split(), "ру": "ра ро ку ми на ст".split()}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(1, 500, syllables), lang) for lang, syllables in SYLLABLES.items()]
    rows += [
        (prose(1, 500), "ba"),
        (None, "ba"),
        (prose(2, 500, SYLLABLES["su"]), None),
    ]
    return fit_language_model(table(spark, rows, text="string", lang="string"))


def test_viterbi_paths_are_optimal():
    sizes = [3, 0, 1, 6, 6, 2, 5]
    bounds = arrays.sizes_to_bounds(sizes)
    scores = np.random.default_rng(1).normal(size=(sum(sizes), 3))
    paths = viterbi_decode(scores, bounds, penalty=0.7)

    def score_path(offset, path):
        switches = sum(prev != curr for prev, curr in zip(path, path[1:]))
        return (
            sum(scores[offset + i, state] for i, state in enumerate(path))
            - 0.7 * switches
        )

    for offset, size in zip(bounds, sizes):
        best_score = max(
            score_path(offset, path) for path in product(range(3), repeat=size)
        )
        assert score_path(offset, paths[offset : offset + size]) == pytest.approx(
            best_score
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        prose(7, 30),
        prose(7, 20, SYLLABLES["su"]),
        prose(7, 1, SYLLABLES["ру"]).upper(),
    ]
    texts = ["😀 " + " ".join(parts), f"{prose(8, 20)} su {prose(9, 20)}", "λόγος"]
    actual = collect_by_doc_id(identify_languages(make_documents(spark, texts), model))
    spans = [(texts[0][span.start : span.end], span.lang) for span in actual[0].spans]
    assert spans == list(zip([part.strip(".") for part in parts], ["ba", "su", "ру"]))
    assert actual[0].lang == "ba" and 0.5 < actual[0].score < 0.7
    assert [span.lang for span in actual[1].spans] == ["ba"]
    assert actual[2].lang in model.languages


def test_handles_edge_case_rows(spark, model, odd, odd_rows, nothing):
    actual = identify_languages(odd, model).collect()
    assert len(actual) == len(odd_rows)
    for row in actual:
        if row.doc_id in (0, 1, 2):
            assert row[1:] == ("und", 0, [])
        elif row.doc_id != -(2**63):
            assert row[1:3] == ("ba", 1)
    assert (
        identify_languages(make_documents(spark, ["12 + 3"]), model).first().lang
        == "und"
    )
    assert identify_languages(nothing, model).collect() == []

    empty_model = fit_language_model(
        table(spark, [("word", None)], text="string", lang="string")
    )
    assert identify_languages(make_documents(spark, ["word"]), empty_model).first()[
        1:3
    ] == ("und", 0)


def test_document_languages_query(spark, shop):
    labels = {row.doc_id: row.lang for row in read_corpus_table(spark, shop).collect()}
    actual = collect_by_doc_id(queries.document_languages(spark, shop))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    assert (
        np.mean([actual[doc_id].lang_pred == labels[doc_id] for doc_id in held_out])
        >= 0.98
    )
    assert actual.keys() == labels.keys() and all(
        0 <= row.score <= 1 for row in actual.values()
    )
