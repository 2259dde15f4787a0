"""Test tokenization and hashing of text chunks against a pure Python reference."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewire.llm.tasks import CHUNK_BYTES, iter_chunks
from scorewire.llm.words import TokenizedChunk, normalize_texts
from tests.llm.corpus import as_utf8, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1c\xa0é😀", max_size=40), max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    chunk = TokenizedChunk(as_utf8(["cut off", *texts])[1:])
    words = [bytes(chunk.data[a:b]).decode() for a, b in zip(chunk.starts, chunk.stops)]
    assert [words[a:b] for a, b in pairwise(chunk.bounds)] == list(map(words_of, texts))
    for length in (1, 2):
        _, starts = chunk.windows(length)
        ngrams = [tuple(words[start : start + length]) for start in starts]
        hashes = chunk.run_hashes(starts, length)
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * pos + "y" + "x" * (40 - pos) for pos in range(41)]
    assert len(np.unique(TokenizedChunk(as_utf8(variants)).hashes)) == 41


def test_normalization_splits_on_unicode_punctuation():
    normalized = normalize_texts(
        as_utf8(["“ÉTÉ”—it’s\xa0No.5!", None, "हिंदी。Да"])
    ).to_pylist()
    assert [text.decode().split() for text in normalized] == [
        ["été", "it", "s", "no", "5"],
        [],
        ["हिंदी", "да"],
    ]


def test_chunking_bounds_size_and_preserves_row_count():
    texts = as_utf8(
        ["x" * (CHUNK_BYTES // 3)] * 9 + ["x" * 3 * CHUNK_BYTES] + [None] * 5000
    )
    chunks = [chunk for (chunk,) in iter_chunks([texts])]
    assert sum(map(len, chunks)) == len(texts) and max(map(len, chunks)) <= 2049
    assert sorted(chunk.nbytes for chunk in chunks)[-2] < 2 * CHUNK_BYTES
