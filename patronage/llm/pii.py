"""Detect and redact PII with a span classifier trained by weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them
(`pii_labelers`). One pass over the corpus estimates labeler reliability and trains the classifier
(`weak_supervision`); a second applies it. Well-formed email addresses, IP addresses, card numbers
and international phone numbers are always reported, regardless of the classifier's prediction.

Texts are processed row by row using only Spark built-in functions, so no text is shuffled. Null
ids, duplicate rows and extra columns therefore need no special handling: every input row produces
one output row. A null text has no spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from patronage.llm.corpus import doc_id, text_or_empty
from patronage.llm.pii_labelers import PII_KINDS, PiiKind
from patronage.llm.weak_supervision import Classifier, fit_classifier

_NUM_LABELERS = 3
_CONTEXT_CHARACTERS = 48
_NUM_LENGTH_BUCKETS = 6
_NUM_DIGIT_BUCKETS = 4
_TRAIT_CARDINALITIES = [len(PII_KINDS), _NUM_LENGTH_BUCKETS, _NUM_DIGIT_BUCKETS, 2]
# The UTF-32 decoder strips one leading byte order mark, so prepend one to keep the text intact.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def fit_span_classifier(docs: DataFrame) -> Classifier:
    """Train a classifier on the labeler votes for all candidate spans in the `text` column."""
    candidates = docs.select(inline(_find_candidate_spans(text_or_empty())))
    return fit_classifier(candidates, _NUM_LABELERS, _TRAIT_CARDINALITIES)


def find_personal_data(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start and then in `PII_KINDS` order.

    A span has a `kind`, `start` and `end` offsets in code points, the classifier's `probability`,
    and a `base` flag for spans accepted regardless of that probability. Spans of different kinds
    can overlap, but only a base span can be fully contained in an earlier one.
    """
    return docs.select(
        doc_id(), _detect_spans(text_or_empty(), classifier).alias("spans")
    )


def redact(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. All rows and columns are
    preserved, and a null text stays null.
    """
    text = col("text").cast("string")
    return docs.withColumn(
        "text",
        _let(
            _detect_spans(text_or_empty(), classifier),
            lambda spans: when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
                text
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def get_levels(values: Column) -> Column:
        return sequence(lit(0), log2(F.size(values) + 1).cast("int"))

    return _let(values, lambda values: aggregate(get_levels(values), values, scan_step))


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, with their labeler votes and features."""
    prefilters = sorted({kind.needs for kind in PII_KINDS})

    def find_for_kind(kind: PiiKind, prefilter_hits: Column) -> Column:
        matches = regexp_extract_all(text, lit(kind.pattern), 0)
        spans = _let(
            matches,
            lambda matches: when(
                F.size(matches) > 0, _locate_matches(kind, text, matches)
            ),
        )
        return coalesce(
            when(prefilter_hits[prefilters.index(kind.needs)], spans), array()
        )

    return _let(
        array([text.rlike(pattern) for pattern in prefilters]),
        lambda hits: concat(*[find_for_kind(kind, hits) for kind in PII_KINDS]),
    )


def _locate_matches(kind: PiiKind, text: Column, matches: Column) -> Column:
    """Convert regex matches to candidate spans, deriving offsets from match and gap lengths."""

    def build_candidate(value: Column, gap: Column, end: Column) -> Column:
        size = length(value)
        left_context = right(gap, lit(_CONTEXT_CHARACTERS))
        features = [
            lit(PII_KINDS.index(kind)),
            least(floor(log2(size)), lit(_NUM_LENGTH_BUCKETS - 1)),
            ceil((_NUM_DIGIT_BUCKETS - 1) * regexp_count(value, lit("[0-9]")) / size),
            left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
        ]
        return struct(
            (end - size).alias("start"),
            array([feature.cast("int") for feature in features]).alias("traits"),
            end.alias("end"),
            kind.votes(value, left_context).alias("votes"),
            lit(kind.name).alias("kind"),
            lit(kind.base).alias("base"),
        )

    def build_candidates(gaps: Column) -> Column:
        strides = transform(matches, lambda value, i: length(value) + length(gaps[i]))
        ends = _prefix_scan(strides, lambda a, b: a + b)
        return transform(ends, lambda end, i: build_candidate(matches[i], gaps[i], end))

    return _let(split(text, kind.pattern), build_candidates)


def _detect_spans(text: Column, classifier: Classifier) -> Column:
    def classify(candidate: Column) -> Column:
        return _let(
            classifier.probability(candidate["votes"], candidate["traits"]),
            lambda probability: when(
                when(candidate["base"], candidate["votes"][0] > 0).otherwise(
                    probability > 0.5
                ),
                struct(
                    *[
                        candidate[name].alias(name)
                        for name in ("kind", "start", "end", "base")
                    ],
                    probability.alias("probability"),
                ),
            ),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column, max_ends: Column) -> Column:
            return span["base"] | (i == 0) | (span["end"] > get(max_ends, i - 1))

        return _let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, i, max_ends)
            ),
        )

    sorted_candidates = sort_array(_find_candidate_spans(text))
    return _let(
        array_compact(transform(sorted_candidates, classify)), drop_nested_spans
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing fixed-width UTF-32 to avoid scanning for offsets."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, redact_segment), tail)

    running_max_ends = _prefix_scan(spans["end"], greatest)
    return _let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda utf32: _let(
            running_max_ends, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
