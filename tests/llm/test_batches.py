import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import batches
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.text("aB9 \n\x00.¿é—₿、語🙂İ", max_size=60) | st.text(max_size=20), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_terms_match_regex_reference(texts):
    array = pa.array(["skipped", *texts]).slice(1)
    assert batches.find_words(array).lists().to_pylist() == [
        split_words(text) for text in texts
    ]
    terms = [
        re.findall(batches.TERM_PATTERN, text)
        for text in pc.utf8_lower(array).to_pylist()
    ]
    assert batches.find_terms(array).lists().to_pylist() == terms


def test_hashes_match_only_for_identical_words():
    words = [
        f"{'a' * size}{suffix}" for size in range(70) for suffix in ("b", "c", "\x00")
    ]
    hashes = (
        batches.find_words(pa.array([" ".join(words), "\t".join(words)]))
        .hashes()
        .tolist()
    )
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(hashes)) == len(words)


def test_slices_preserve_text_boundaries_and_order():
    texts = ["a" * batches.SLICE_BYTES, None, "b", "c" * 3 * batches.SLICE_BYTES, "d"]
    slices = list(batches.iter_slices(pa.array(texts)))
    assert [offset for offset, _ in slices] == [0, 3]
    assert [text for _, array in slices for text in array.to_pylist()] == [
        t or "" for t in texts
    ]
