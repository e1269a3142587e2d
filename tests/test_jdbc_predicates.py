import datetime as dt

from barscope.sources.jdbc import month_predicates


def test_us_months_are_text_ranges_with_a_catch_all():
    preds = month_predicates(dt.date(2023, 12, 5), dt.date(2024, 2, 10), True)
    assert preds[:3] == [
        "date >= '20231201' AND date < '20240101'",
        "date >= '20240101' AND date < '20240201'",
        "date >= '20240201' AND date < '20240301'",
    ]
    assert preds[3] == "date IS NULL OR date < '20231201' OR date >= '20240301'"


def test_india_months_push_the_as_of_date():
    preds = month_predicates(dt.date(2024, 5, 1), dt.date(2024, 8, 30), False, as_of=dt.date(2024, 6, 14))
    assert preds == [
        "date1 >= DATE '2024-05-01' AND date1 < DATE '2024-06-01' AND date1 <= DATE '2024-06-14'",
        "date1 >= DATE '2024-06-01' AND date1 < DATE '2024-07-01' AND date1 <= DATE '2024-06-14'",
        "date1 IS NULL OR date1 < DATE '2024-05-01'",
    ]


def test_every_session_up_to_as_of_is_read_once(spark):
    days = spark.sql("select explode(sequence(date'2023-11-20', date'2024-07-10', interval 1 day)) date1 union all select null")
    first, last = dt.date(2024, 1, 1), dt.date(2024, 2, 10)
    for as_of in (dt.date(2024, 1, 20), last, dt.date(2024, 6, 14)):
        clauses = month_predicates(first, last, False, as_of)
        read = sorted(r.date1 or dt.date.min for c in clauses for r in days.where(c).collect())
        assert read == sorted(r.date1 or dt.date.min for r in days.where(f"date1 is null or date1 <= '{as_of}'").collect())
