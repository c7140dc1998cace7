"""Tokenisation against the tiktoken library, and counts by section."""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quotecast.llm import attribute, bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = bpe.read_ranks(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("'stmdrevlLa1é漢😀!. \n\t\r\x85\xa0　")) | st.text(), min_size=1, max_size=8))
def test_ids_equal_those_of_the_library(encoding, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    ids, _, counts = bpe.tokenise(pa.array(texts), RANKS)
    expected = [encoding.encode_ordinary(t) for t in texts]
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_encoding_round_trip(docs, encoding, tokenizer_dir):
    found = bpe.decode(bpe.encode(docs, tokenizer_dir), tokenizer_dir).collect()
    assert len(found) == docs.count()
    for row in found:
        text = (row.text or "").encode()
        assert row.token_ids == encoding.encode_ordinary(row.text or "") and bytes(row.decoded) == text
        ends = [*row.token_starts[1:], len(text)]
        assert all(text[a:b] == encoding.decode_single_token_bytes(t) for t, a, b in zip(row.token_ids, row.token_starts, ends, strict=False))


def test_tokens_that_cross_a_boundary(docs, tokenizer_dir):
    import numpy as np

    begin, end, starts = np.array([0, 3, 9]), np.array([3, 9, 12]), np.array([0, 4, 9])
    assert [c.tolist() for c in attribute.section_of(begin, end, starts, "first")] == [[0, 0, 2], [False, True, False]]
    assert attribute.section_of(begin, end, starts, "most")[0].tolist() == [0, 1, 2]
    for row in attribute.count_by_section(docs, tokenizer_dir=tokenizer_dir).collect():
        assert sum(s.tokens for s in row.sections) == row.n_tokens
        assert len(row.sections) == (len(row.text.removesuffix("\n").split("\n")) if row.text else 0)
    with pytest.raises(ValueError):
        attribute.count_by_section(docs, rule="any", tokenizer_dir=tokenizer_dir)
