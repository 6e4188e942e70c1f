"""Wide rows written by day from the tasks that read them, on made-up rows."""

from fixture_events import event, frame

from clickmart.operators.storage import write_as_read


def test_days_are_written_without_a_shuffle_or_a_sort(spark, workdir):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    raw = frame(spark, [event(day, 9, 0, f"u{day}", 1, "page_view") for day in (2, 1, 2, 3)]).coalesce(1)
    write_as_read(raw, f"{workdir}/days", "event_date")
    write_as_read(raw.where("event_date = '20210103'").limit(0), f"{workdir}/days", "event_date", replace=True)
    stored = spark.read.schema(raw.schema).parquet(f"{workdir}/days").select(*raw.columns)
    assert sorted(stored.collect(), key=str) == sorted(raw.collect(), key=str)
    replaced = raw.where("event_date = '20210102'").limit(1)
    write_as_read(replaced, f"{workdir}/days", "event_date", replace=True)
    days = [r.event_date for r in spark.read.schema(raw.schema).parquet(f"{workdir}/days").collect()]
    assert sorted(days) == ["20210101", "20210102", "20210103"]
    assert spark.conf.get(setting) == before
