"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro".split()
)

# Column names that the operators use themselves.
COLLIDING_COLUMN_NAMES = (
    "utf8 key count node bucket component size group kept spans shard fingerprint position votes "
    "traits target in_model n_tokens virtual_slot row _word _slice matches repeats passages "
    "docs.text"
).split()


def prose(seed, words=120, syllables=_SYLLABLES):
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in tokens)


def table(spark, rows, **column_types):
    """Create a DataFrame from tuples, with column names and Arrow types given as keywords."""
    columns = list(zip(*rows)) or [[] for _ in column_types]
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in column_types.items()}
    )
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=schema)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from (ID, text) pairs, or from texts with their index as ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return table(spark, pairs, doc_id="int64", text="string").repartition(3)


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
