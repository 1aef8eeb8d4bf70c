"""Test the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotecast.llm import batches
from quotecast.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\v\f\x00\x1cé😀\u00a0", max_size=90), min_size=1
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_are_split_hashed_and_joined(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    hashes = words.hashes().tolist()
    assert (
        len(set(all_tokens))
        == len(set(hashes))
        == len(set(zip(all_tokens, hashes, strict=True)))
    )
    keep_mask = np.ones(len(all_tokens), bool)
    assert words.joined(keep_mask).to_pylist() == [
        " ".join(tokens) for tokens in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (199 - position) for position in range(200)
    ]
    prefixes = ["a" * size for size in range(1, 200)]
    assert len(set(Words.of(pa.array(variants + prefixes)).hashes())) == 399


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 6))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    full_batch = pa.record_batch({"key": sorted(keys)})
    input_batches = (
        full_batch[start : start + batch_size]
        for start in range(0, len(keys), batch_size)
    )
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert [key for batch_keys in rebatched_keys for key in batch_keys] == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched_keys) == len(set(keys))
