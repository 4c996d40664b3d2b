import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows, sample_dir
from voltfare.llm import bpe, jobs, tokens

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *(
        "the",
        "aaaa",
        "Σ",
        "İ",
        "é",
        "́",
        "😀",
        "漢",
        "՘",
        "12",
        "'s",
        "'",
        "ll",
        ".",
        ",",
        "!",
    ),
    *(" ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "　", "᠎"),
    *("<|endoftext|>", "<|startoftext|>", "<|"),
]
text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    ),
    max_size=5,
)
hypothesis_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(json.loads(tokens.read_tokenizer(BYTE_LEVEL)))


@pytest.fixture(
    scope="module", params=["word level", "byte level", "with a prefix space"]
)
def definition(request):
    tokenizer_json = tokens.read_tokenizer(
        WORD_LEVEL if request.param == "word level" else BYTE_LEVEL
    )
    config = json.loads(tokenizer_json)
    if request.param == "with a prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    assert tokens.supports_segment_encoding(config) == request.param.endswith("level")
    return tokens.library_encoder(json.dumps(config)), Tokenizer.from_str(
        json.dumps(config)
    )


@hypothesis_settings
@given(texts=text_lists)
def test_word_cache_does_not_change_token_ids(definition, texts):
    encoder, reference = definition
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@hypothesis_settings
@given(texts=text_lists)
def test_encode_matches_reference_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == brute_force.token_ids(BYTE_LEVEL, texts)
    assert codec.decode(ids).to_pylist() == texts


@hypothesis_settings
@given(ids=st.lists(st.integers(100, 260) | st.integers(50_000, 50_300), max_size=8))
def test_decode_matches_reference(codec, ids):
    expected = brute_force.tokenizer(BYTE_LEVEL).decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [expected]


def test_token_pair_is_compatible_iff_merging_its_bytes_reproduces_it(codec):
    vocabulary = codec.vocabulary
    rng = np.random.default_rng(9)
    identical_pairs = np.arange(3000).repeat(2).reshape(-1, 2)
    pairs = np.vstack(
        [
            identical_pairs,
            *(rng.integers(0, high, (8000, 2)) for high in (1500, 50_256)),
        ]
    )
    pair_bytes = (
        vocabulary.tokens[left] + vocabulary.tokens[right] for left, right in pairs
    )
    expected = [
        vocabulary.merge(word) == pair for word, pair in zip(pair_bytes, pairs.tolist())
    ]
    assert (
        vocabulary.compatible(*pairs.T).tolist() == expected
        and 0.5 < np.mean(expected) < 0.99
    )


def test_falls_back_to_merge_only_for_incorrect_proposals(codec, monkeypatch):
    vocabulary, merge_calls = codec.vocabulary, []
    words = sorted({f" {word}".encode() for word in generate_text(1, 500).split()})
    mismatched = [
        word for word in words if vocabulary.propose(word) != vocabulary.merge(word)
    ]
    monkeypatch.setattr(vocabulary, "merge", merge_calls.append)
    vocabulary.encode_words(words)
    assert sorted(merge_calls) == mismatched and 0 < len(mismatched) < len(words)


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_SEGMENTS", 20)
    encoder = tokens.CachingEncoder(
        lambda words: [[int(word)] for word in words], wordwise=True
    )
    for number in range(100):
        assert encoder.encode(pa.array([f"7 {number}"]))[0].tolist() == [7, number]
    assert len(encoder._known) <= 22


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 250_000), "twice", "twice"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [*range(10), None, None])
    )
    encoded_df = bpe.encode(docs, BYTE_LEVEL)
    rows = collect_rows(bpe.decode(encoded_df, BYTE_LEVEL), "doc_id")
    assert [row["token_ids"] for row in rows] == brute_force.token_ids(
        BYTE_LEVEL, texts
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert bpe.round_trip(make_documents(spark, []), BYTE_LEVEL).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    ids = [None, [], [64, None, -5, 2**40, 65]]
    ids_df = make_df(spark, "n int, token_ids array<long>", enumerate(ids))
    assert collect_column(bpe.decode(ids_df, BYTE_LEVEL), "decoded", "n") == [
        "",
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), WORD_LEVEL)


def test_sample_encoding_matches_reference(spark):
    texts = [row["text"] for row in sample_rows("documents", "sf0.01")]
    rows = collect_rows(jobs.token_round_trip(spark, sample_dir("sf0.01")), "doc_id")
    assert [
        (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) for row in rows
    ] == [
        (
            len(ids),
            brute_force.digest(",".join(map(str, ids))),
            brute_force.digest(text),
        )
        for ids, text in zip(brute_force.token_ids(BYTE_LEVEL, texts), texts)
    ]
