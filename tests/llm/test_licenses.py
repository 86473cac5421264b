"""Test matching of license templates (mandatory, optional, replaceable text) and base phrases."""

import random
import re

import pytest

from patronage.llm import queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.license_templates import LICENSE_TEMPLATES
from patronage.llm.licenses import scan_licenses
from tests.llm.support import collect_by_doc_id, make_documents

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_base_columns(text):
    words = tokenize(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_automaton_matches_equivalent_regex(spark):
    markup = "c [a [b]] <<x:1>> a b [c c] <<y:2>> b [a]"
    pattern = "c(ab?)?.?ab(cc)?.{0,2}b"
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=rng.randrange(16))) for _ in range(1500)]
    docs = make_documents(spark, [" ".join(text) for text in texts])
    actual = collect_by_doc_id(
        scan_licenses(docs, [("made-up", markup)], base_phrases=[])
    )
    expected = [bool(re.search(pattern, text)) for text in texts]
    assert [bool(actual[i].matches) for i in range(len(texts))] == expected
    assert 100 < sum(expected) < 1400


def test_reports_match_spans_and_completeness(spark):
    markup = "[Copyright <<holder:3>>] You may share this [with friends]"
    texts = [
        "So: COPYRIGHT Ann & Bo.\nYou may share this, with friends",
        "you may share this with",
    ]
    actual = collect_by_doc_id(
        scan_licenses(make_documents(spark, texts), [("made-up", markup)])
    )
    assert actual[0].matches == [("made-up", False, 1, 9, 1.0)]
    assert actual[1].matches == [("made-up", False, 0, 4, 4 / 7)]


def test_every_template_requires_exactly_its_mandatory_words(spark):
    cases = []
    for label, markup in LICENSE_TEMPLATES:
        full_text = re.sub("<<.*?>>", " someone ", markup)
        minimal_text = re.sub("<<.*?>>", " ", markup)
        while "[" in minimal_text:
            minimal_text = re.sub(r"\[[^][]*\]", " ", minimal_text)
        edited_words = tokenize(minimal_text)
        edited_words[len(edited_words) // 2] = "not"
        cases += [
            (label, full_text, True),
            (label, minimal_text, True),
            (label, " ".join(edited_words), False),
        ]
    actual = collect_by_doc_id(
        scan_licenses(
            make_documents(spark, [text for _, text, _ in cases]), base_phrases=[]
        )
    )
    for doc_id, (label, text, should_match) in enumerate(cases):
        assert (
            label in {match.label for match in actual[doc_id].matches}
        ) == should_match, text


@pytest.mark.parametrize(
    "markup", ["", "[only optional]", "open [ bracket", "a ] b [ c"]
)
def test_rejects_invalid_markup(nothing, markup):
    with pytest.raises(ValueError):
        scan_licenses(nothing, [("made-up", markup)])


def test_handles_edge_case_rows(odd, odd_rows, nothing):
    expected = [(doc_id, len(tokenize(text)), []) for doc_id, text in odd_rows]
    assert sorted(map(tuple, scan_licenses(odd).collect()), key=str) == sorted(
        expected, key=str
    )
    assert scan_licenses(nothing).collect() == []


def test_license_scan_query(spark, shop, tmp_path):
    texts = [row.text for row in read_corpus_table(spark, shop).collect()]
    texts += [
        "cc by",
        "nc",
        "CC_BY_NC cc by nc",
        "écc by nc",
        "under the MIT licensed",
        None,
    ]
    make_documents(spark, texts).orderBy("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_doc_id(queries.license_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert row[1:6] == expected_base_columns(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert any("gpl-3" in row.labels for row in actual.values())
