"""Test feature hashing against a pure Python reference implementation."""

from collections import Counter

import pytest

from loanloom.errors import MissingColumnsError
from loanloom.models.encoding import Encoding
from loanloom.operators.features import build_features
from loanloom.plans.features import hash_slot_map, hashed_features
from loanloom.runtime.literals import create_local_df
from loanloom.sources.tables import read_loan_tables
from tests.support import assert_rows

UINT32_MODULUS = 2**32


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the signed 32-bit x86 MurmurHash3 of ``data``."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) % UINT32_MODULUS

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(
                int.from_bytes(block, "little") * 0xCC9E2D51 % UINT32_MODULUS, 15
            )
            * 0x1B873593
            % UINT32_MODULUS
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % UINT32_MODULUS
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % UINT32_MODULUS
    return state - UINT32_MODULUS if state >= UINT32_MODULUS // 2 else state


def compute_hashed_terms(row: dict) -> list[tuple[str, str, int, float]]:
    """Return (term, column, hash slot, weight) for each non-null feature in ``row``."""
    features = {name: value for name, value in row.items() if name != "label"}
    terms = [
        (
            (f"{name}={value}", name, 1.0)
            if isinstance(value, str)
            else (name, name, float(value))
        )
        for name, value in sorted(features.items())
        if value is not None
    ]
    return [
        (term, name, murmur3(term.encode()) % len(features), weight)
        for term, name, weight in terms
    ]


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def feature_rows(spark, data_dir) -> list[dict]:
    return build_features(read_loan_tables(spark, data_dir)).rows.toArrow().to_pylist()


def test_reference_murmur3_matches_known_test_vector():
    assert murmur3(b"The quick brown fox jumps over the lazy dog", seed=0) == 0x2E4FF723


def test_hashed_features(spark, data_dir, feature_rows):
    actual_by_id = {
        row.sk_id_curr: row for row in hashed_features(spark, data_dir).collect()
    }
    assert len(actual_by_id) == len(feature_rows)
    for row in feature_rows:
        vector = [0.0] * (len(row) - 1)
        for _, _, slot, weight in compute_hashed_terms(row):
            vector[slot] += weight
        assert actual_by_id[row["sk_id_curr"]][1:] == (
            row["label"],
            len(vector),
            pytest.approx(vector, rel=1e-9, abs=1e-6),
        )


def test_hash_slot_map(spark, data_dir, feature_rows):
    term_counts = Counter(
        term[:3] for row in feature_rows for term in compute_hashed_terms(row)
    )
    terms_per_slot = Counter(slot for _, _, slot in term_counts)
    expected = [
        (term, name, slot, n, terms_per_slot[slot])
        for (term, name, slot), n in term_counts.items()
    ]
    assert_rows(hash_slot_map(spark, data_dir), expected)


def test_feature_vector_is_independent_of_column_order_and_label(spark):
    first_df = create_local_df(
        spark,
        [(1, 0, 0.1, "x")],
        "sk_id_curr bigint, label int, amount double, kind string",
    )
    second_df = create_local_df(
        spark,
        [("x", 0.1, 1, 1)],
        "kind string, amount double, label int, sk_id_curr bigint",
    )
    vectors = [
        Encoding.of(df).encode(df, "label").first().features
        for df in (first_df, second_df)
    ]
    assert vectors[0] == vectors[1]


def test_encode_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="amount, kind"):
        Encoding(["id", "amount"], ["kind"], 4).encode(spark.range(1), "id")
