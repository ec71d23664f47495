"""Tests for minimum bin slack sequence packing and the token encoder."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from dailybars.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_windows,
)
from dailybars.llm.tokens import Encoder
from tests.llm.corpus import documents, random_text, tokenizer_path

property_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
length_counts = st.dictionaries(st.integers(1, 20), st.integers(1, 4), max_size=5)


@property_settings
@given(length_counts, st.integers(0, 40))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    sums = (
        np.dot(list(histogram), counts)
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram) and sum(solution.elements()) == max(
        total for total in sums if total <= capacity
    )


@property_settings
@given(length_counts, st.sampled_from([0, 2, 20]))
def test_plan_assigns_every_chunk_without_overlap(histogram, max_slack):
    ranks, positions = [], []
    for slots in plan_windows(histogram, 20, max_slack):
        for i in range(slots.n_pieces):
            start = (
                slots.position
                + i // slots.abreast * slots.stride
                + i % slots.abreast * slots.length
            )
            assert max_slack < 20 or start % 20 + slots.length <= 20
            ranks.append((slots.length, slots.first_rank + i))
            positions += range(start, start + slots.length)
    assert sorted(ranks) == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]
    assert len(set(positions)) == len(positions)
    assert all(
        n_tokens >= 20 - max_slack
        for n_tokens in np.bincount(np.array(positions, int) // 20)[:-1]
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 256).tolist(), 1)
    )
    assert len(plan_windows(histogram, 256, 2)) < 20 * 256


@pytest.mark.parametrize(("n_empty", "padding"), [(2, [7] * 5), (3, [])])
def test_window_is_padded_unless_length_is_power_of_two(spark, n_empty, padding):
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"), end_id=50256)
    docs = documents(spark, ["a a a a", "a a", "a a a a a a a a", *[None] * n_empty])
    windows = assemble_sequences(
        pack_documents(docs, encoder, 8, max_slack=8), 8, pad_id=7
    )
    windows = windows.orderBy("sequence_id").collect()
    assert [window.lengths for window in windows] == [[8], [5, 3], [1] * (n_empty + 1)]
    assert (
        np.frombuffer(windows[-1].ids, "<u4").tolist()
        == [50256] * (n_empty + 1) + padding
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("dailybars.llm.tokens._MAX_REMEMBERED", 500)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    parts = [
        *whitespace,
        *"     \n\n\n..,,''sstAaZ19é\u0301Σà中😀\x7f<|>",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(tokenizer_path(name), end_id=1)
    rng = np.random.default_rng(0)
    for _ in range(3):
        texts = ["".join(rng.choice(parts, rng.integers(30))) for _ in range(3000)]
        assert_same_ids(encoder, Tokenizer.from_file(tokenizer_path(name)), texts)


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    assert_same_ids(
        Encoder(str(tmp_path / "prefixing.json"), end_id=0),
        tokenizer,
        [f"{random_text(1, 9)}.\nEnd, now."],
    )
