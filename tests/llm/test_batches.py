"""Tests for the cache and Arrow batch size limits that bound Python worker memory."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import BoundedCache
from tillhouse.llm.corpus import ARROW_BATCH_SETTING, set_default_arrow_batch_size


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abé", max_size=2), unique=True)),
    st.sampled_from([20, 1 << 20]),
)
def test_cache_returns_correct_results_and_avoids_recomputation_until_full(
    batches, cache_size
):
    computed = []

    def to_upper(words):
        computed.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = BoundedCache(to_upper, cache_size)
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_size == 20 or len(computed) == len(set(computed))


@pytest.mark.parametrize("chosen, megabytes", [(None, 4), ("9m", 9)])
def test_default_arrow_batch_size_applies_unless_configured(spark, chosen, megabytes):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_SETTING, chosen)
    set_default_arrow_batch_size(session)
    batch_sizes = (
        session.range(0, 200, 1, 1)
        .selectExpr("repeat('x', 100000) AS text")
        .mapInArrow(
            lambda batches: (
                pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches
            ),
            "bytes bigint",
        )
    )
    assert round(max(batch_sizes.collect()).bytes / (1 << 20)) == megabytes
