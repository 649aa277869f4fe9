"""Booking detection and date extraction on sentences written for the tests."""

from datetime import datetime

from tertulia.operators import bookings as B

NOW = datetime(2024, 2, 3, 12, 0)


def run(spark, texts, fn):
    df = spark.createDataFrame([(i, t, NOW) for i, t in enumerate(texts)],
                               "message_id bigint, body string, created_at timestamp")
    return [r[1] for r in sorted(fn(df).collect())]


def test_keyword_substrings_ignore_case_not_accents(spark):
    texts = ["my facebook page", "hasta mañana", "BOOK it", "habitacion libre", "necesito habitación ya", "", None]
    assert run(spark, texts, B.detect_booking_intent) == [True, False, True, False, True, False, False]


def test_type_precedence(spark):
    texts = ["tour y mesa", "una sala", "nothing"]
    assert run(spark, texts, lambda d: B.classify_booking_type(d, "worker")) == ["tour", "room", "generic"]
    assert run(spark, texts, lambda d: B.classify_booking_type(d, "seeder")) == ["table", "room", "generic"]


def test_booking_dates(spark):
    texts = ["mañana a las 10", "mañana 2024-03-05 9:30", "2024-02-30 25:00", "18:15", "nada"]
    got = run(spark, texts, B.extract_booking_date)
    assert got == [datetime(2024, 2, 4, 12, 0), datetime(2024, 3, 5, 9, 30), None, datetime(2024, 2, 3, 18, 15), None]
    tomorrow_only = run(spark, texts, lambda d: B.extract_booking_date(d, explicit=False))
    assert tomorrow_only == [datetime(2024, 2, 4, 12, 0), datetime(2024, 2, 4, 12, 0), None, None, None]


def test_confirmations_never_trigger_and_no_double_booking(spark):
    msgs = spark.createDataFrame([
        (1, 1, 1, " Booking #7 creado exitosamente.", NOW),
        (2, 1, 5, "quiero reservar", NOW),
        (3, 1, None, "reserva", NOW),
        (4, 1, 5, "reserva otra", NOW),
    ], "message_id bigint, chat_id bigint, sender_id bigint, body string, created_at timestamp")
    bookings = spark.createDataFrame([(10, 4)], "booking_id bigint, message_id bigint")
    events = spark.createDataFrame([(20,)], "event_id bigint")
    made = B.create_bookings(msgs, bookings, events).collect()
    assert [(r.message_id, r.booking_id, r.event_id, r.status) for r in made] == [(2, 11, 21, "PENDING")]
