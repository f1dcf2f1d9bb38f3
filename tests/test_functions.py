"""Edge-case tests for the shared SQL expressions."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_raw_df, to_sorted_tuples
from tillhouse.functions.columns import quoted
from tillhouse.functions.money import divide_money
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import is_on_dates, parse_iso_timestamp, utc_date
from tillhouse.sources.bus import parse_typed_messages
from tillhouse.sources.envelopes import encode_envelopes, parse_typed_events
from tillhouse.sources.readers import create_local_dataframe

CENT = Decimal("0.01")
MEAN_EXPR = divide_money("sum(amount)", "count(amount)")
AMOUNTS = st.decimals(min_value=-(10**16) + 1, max_value=10**16 - 1, places=2)
TIMES = st.datetimes(datetime(1900, 1, 1), datetime(9000, 1, 1), timezones=st.just(UTC))
fast_hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


@fast_hypothesis_settings
@given(
    st.lists(
        AMOUNTS | st.sampled_from([CENT, -CENT, Decimal(0)]), min_size=1, max_size=6
    )
)
def test_mean_matches_exact_half_up_rounding(spark, amounts):
    df = create_local_dataframe(
        spark, [(amount,) for amount in [*amounts, None]], "amount decimal(18,2)"
    )
    expected = (sum(amounts) / len(amounts)).quantize(CENT, ROUND_HALF_UP)
    assert df.selectExpr(MEAN_EXPR).first()[0] == expected


def test_mean_just_below_half_a_cent_avoids_double_rounding(spark):
    df = spark.range(100_001).selectExpr(
        "CAST(if(id < 50000, 0.01, 0) AS decimal(18,2)) AS amount"
    )
    assert df.selectExpr(MEAN_EXPR).first()[0] == 0


def test_is_blank_matches_exactly_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0xD800)]
    df = create_local_dataframe(
        spark, [(character,) for character in characters], "text string"
    )
    separators = "\x1c\x1d\x1e\x1f"
    assert to_sorted_tuples(df.where(is_blank("text"))) == [
        (c,) for c in characters if c.isspace() and c not in separators
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "line\nbreak", "100%_"]
)
def test_quoted_string_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2026-03-01T10:00:00.1234569Z", datetime(2026, 3, 1, 10, 0, 0, 123456, UTC)),
        ("2026-03-01T01:00:00+02:00", datetime(2026, 2, 28, 23, tzinfo=UTC)),
        ("2026-03-01T10:00:00", datetime(2026, 3, 1, 10, tzinfo=UTC)),
        ("2026-03-01T10:00Z", datetime(2026, 3, 1, 10, tzinfo=UTC)),
        ("2026-03-01T10:00:00,5Z", datetime(2026, 3, 1, 10, 0, 0, 500_000, UTC)),
        ("20260301T100000Z", datetime(2026, 3, 1, 10, tzinfo=UTC)),
        ("2026-03-01T10-0130", datetime(2026, 3, 1, 11, 30, tzinfo=UTC)),
        ("2026-02-30T10:00:00Z", None),
        ("2026", None),
        ("now", None),
        ("2026-03-01T10:00:00Z\n", None),
    ],
)
def test_parse_iso_timestamp(harsh_spark, text, expected):
    assert to_sorted_tuples(
        create_local_dataframe(harsh_spark, [(text,)], "text string").selectExpr(
            parse_iso_timestamp("text")
        )
    ) == [(expected,)]


def test_dates_use_utc_including_pre_epoch_and_min_max_dates(harsh_spark):
    times = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, tzinfo=UTC),
    ]
    df = create_local_dataframe(
        harsh_spark, [(time,) for time in [*times, None]], "time timestamp"
    )
    days = [None, date.min, date(1969, 12, 31), date.max]
    assert to_sorted_tuples(
        df.where(is_on_dates("time", days)).selectExpr(utc_date("time"))
    ) == [(day,) for day in days]


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            TIMES,
            st.text(),
            st.none() | st.text(),
            st.none() | AMOUNTS,
            st.text(),
            st.integers(-9, 9),
        )
    )
)
def test_envelope_encoding_round_trips_losslessly(harsh_spark, rows):
    events_df = create_local_dataframe(
        harsh_spark,
        rows,
        """event_timestamp timestamp, order_id string, customer_id string,
                                              total_amount decimal(18,2), status string, item_count int""",
    )
    messages_df = encode_envelopes(events_df, "OrderEvent").selectExpr(
        "body", "0 AS partition_id", "0 AS sequence_number"
    )
    assert to_sorted_tuples(
        parse_typed_events(messages_df).select(*events_df.columns)
    ) == to_sorted_tuples(rows)


def test_unparseable_field_does_not_affect_other_fields(spark):
    # The message is deliberately malformed for this test.
    body = '{"EventType": "Order\\u0045vent", "Timestamp": "soon", "Data": {"TotalAmount": "n/a", "ItemCount": "2"}}'
    event = parse_typed_events(
        make_raw_df(spark, "hub_messages", [{"body": body}])
    ).first()
    assert (event.event_type, event.item_count) == ("OrderEvent", 2)
    assert (event.event_timestamp, event.total_amount) == (None, None)


def test_ignores_duplicate_or_oversized_extra_fields_and_drops_malformed_json(spark):
    # The messages are synthetic, and the last three are deliberately malformed.
    prefix = '{"EventType": "OrderEvent", "Timestamp": "2026-03-01T10:00Z", "Data": {"TotalAmount": 9999999999999999.99}'
    suffixes = [
        ', "X": 1, "X": 2}',
        ', "X": "' + "x" * 21_000_000 + '"}',
        ', "X": 1, "X": 2',
        ', "X": 1, "X": 2} {}',
        ', "X": 1, "X": [oops]}',
    ]
    rows = [
        {"sequence_number": i, "body": prefix + suffix}
        for i, suffix in enumerate(suffixes)
    ]
    messages_df = make_raw_df(spark, "hub_messages", rows)
    expected_values = datetime(2026, 3, 1, 10, tzinfo=UTC), Decimal(
        "9999999999999999.99"
    )
    assert to_sorted_tuples(
        parse_typed_events(messages_df).select(
            "sequence_number", "event_timestamp", "total_amount"
        )
    ) == [
        (0, *expected_values),
        (1, *expected_values),
    ]
    body = '{"X": 1, "X": 2, "message": {"orderId": "o", "items": [{"productId": "p", "quantity": 2}]}}'
    bus_messages_df = make_raw_df(
        spark, "bus_messages", [{"message_type": "OrderCreated", "body": body}]
    )
    orders_df = parse_typed_messages(bus_messages_df, "OrderCreated")
    assert to_sorted_tuples(orders_df.selectExpr("order_id", "inline(items)")) == [
        ("o", "p", 2, None)
    ]
