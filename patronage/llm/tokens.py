"""Count and encode the tokens of documents with a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from patronage.llm import arrays
from patronage.llm.corpus import deduplicate_as_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORD_CACHE_SIZE = 1 << 19


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a file on the driver, by default in the TOKENIZER_DIR directory."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def count_tokens(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Compute each document's `n_tokens`, the length of its `encode` output, at much lower cost."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return deduplicate_as_utf8(docs).mapInArrow(
        partial(_count_partition_tokens, shared), "doc_id long, n_tokens long"
    )


def encode(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Encode each document as `tokens`, appending the next unused id as the end-of-text token.

    A null or empty text yields only that token. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = deduplicate_as_utf8(docs)
    return texts.mapInArrow(
        partial(_encode_partition, shared), "doc_id long, tokens array<int>"
    )


def _build_encoding(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


def _encode_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = _build_encoding(shared.value)
    end_of_text = max(shared.value.values()) + 1
    for chunk in arrays.split_batches(batches):
        texts = (text.decode(errors="replace") for text in chunk["utf8"].to_pylist())
        tokens = [[*encoding.encode_ordinary(text), end_of_text] for text in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "tokens": pa.array(tokens, pa.list_(pa.int32())),
            }
        )


def _count_partition_tokens(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens per document, caching the count of each distinct word. A space followed by a
    visible character always starts a new token, so texts can safely be split into words there.
    """
    encoding = _build_encoding(shared.value)
    cache: dict[bytes, int] = {}

    def count_and_cache(word: bytes) -> int:
        cache[word] = len(encoding.encode_ordinary(word.decode(errors="replace")))
        return cache[word]

    for chunk in arrays.split_batches(batches, 16 * arrays.CHUNK_BYTES):
        data, bounds = arrays.as_bytes(chunk["utf8"])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        encoded_lengths = [
            cache.get(word) or count_and_cache(word)
            for word in words.dictionary.to_numpy(False)
        ]
        tokens_per_word = np.array(encoded_lengths, np.int64)[words.indices.to_numpy()]
        counts = arrays.group_sums(tokens_per_word, np.searchsorted(offsets, bounds))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": counts + 1})
