"""KeySet lookups must be exact, even when the underlying filter is saturated."""

import pytest

from starmart.operators import keysets
from starmart.operators.joins import join_null_safe
from tests.compare import assert_tables_equal


@pytest.mark.parametrize("max_words", [1, keysets.MAX_WORDS])
def test_key_set_matches_semi_and_anti_joins(crowded, monkeypatch, max_words):
    monkeypatch.setattr(keysets, "MAX_WORDS", max_words)
    df = crowded.range(2000).selectExpr("nullif(id % 700, 3) AS key", "id % 2 AS value")
    keys = crowded.range(300).selectExpr("int(nullif(id % 250 * 4, 8)) AS key")
    key_set = keysets.KeySet(keys)
    assert_tables_equal(key_set.matching(df), df.join(keys, "key", "left_semi"))
    assert_tables_equal(
        key_set.matching(df, null_safe=True),
        join_null_safe(df, keys, ["key"], "left_semi"),
    )
    assert_tables_equal(key_set.others(df), df.join(keys, "key", "left_anti"))
