from __future__ import annotations

import string

import pyarrow as pa
import pytest

from furrow.llm.kernels import text
from furrow.llm.kernels.compression import ToxicityModel, train_dictionary

# These insults and texts are synthetic test data.
INSULTS = [b"grobnarkle", b"snurfwiddle", b"blatherquob"]
PLAIN_WORDS = [b"harvesting", b"irrigation", b"greenhouse"]
TEXTS = [
    "",
    " \n ",
    "Grobnarkle!",
    "harvesting snurfwiddle, snurfwiddle irrigation",
    "greenhouse año 温室",
    "greenhouse año 温室",
    " ".join(f"field{number}" for number in range(2000)) + " blatherquob",
]


def count_windows_naive(model: ToxicityModel, document: str) -> tuple[int, int]:
    words = [word.strip(string.punctuation) for word in document.lower().split()]
    window_size = model.window_words
    windows = {
        " ".join(words[i : i + window_size]).encode()
        for i in range(max(len(words) - window_size + 1, 1))
    }
    lengths, savings = model.lengths(pa.array(sorted(windows)))
    return (
        len(windows),
        ((lengths <= model.max_length) & (savings >= model.min_saving)).sum(),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 40, text.CHUNK_BYTES])
@pytest.mark.parametrize("window_words", [1, 2])
def test_window_counts_are_independent_of_chunk_size(
    monkeypatch, window_words, chunk_bytes
):
    model = ToxicityModel(
        train_dictionary(INSULTS), train_dictionary(PLAIN_WORDS), window_words, 60, 2
    )
    expected = [count_windows_naive(model, document) for document in TEXTS]
    monkeypatch.setattr(text, "CHUNK_BYTES", chunk_bytes)
    counts = model.measure(pa.record_batch({"text": TEXTS}))
    assert list(zip(counts["windows"], counts["flagged"])) == expected
    assert (counts["flagged"] > 0).tolist() == [
        False,
        False,
        True,
        True,
        False,
        False,
        True,
    ]
