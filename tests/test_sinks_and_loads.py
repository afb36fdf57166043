"""Writers and loads: round trips, reruns and quarantines."""

from pyspark.sql import functions as F

from diamondwx.plans import archive_jobs, game_jobs, load_jobs, weather_jobs
from diamondwx.sources import sinks


def test_csv_export_reads_back_to_same_rows(spark, odd):
    back = load_jobs.csv_export(spark, odd)
    enriched = weather_jobs.weather_enrich(spark, odd)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in enriched.schema]
    assert back.exceptAll(enriched).count() == 0 and enriched.exceptAll(back).count() == 0


def test_table_materialize_rerun_is_idempotent(spark, sf001):
    first = sorted(tuple(r) for r in load_jobs.table_materialize(spark, sf001).collect())
    second = sorted(tuple(r) for r in load_jobs.table_materialize(spark, sf001).collect())
    assert first == second
    assert {r[0] for r in first} == {"main.ball_averages", "main.ball_averages_monthly"}
    assert spark.table("main.ball_averages").count() == first[0][1]


def test_init_load_counts(spark, odd):
    got = {r.table_name: r.row_count for r in load_jobs.init_load(spark, odd, report=False).collect()}
    raw = spark.read.parquet(f"{odd}/raw_lines.parquet")
    data_lines = raw.where(F.col("source_file").endswith(".csv") & (F.col("line_no") > 1)
                           & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert got == {"raw.gamestats": spark.read.parquet(f"{odd}/games.parquet").count(),
                   "raw.gamedayweather": data_lines}


def lines(spark, items):
    return spark.createDataFrame([(i, f, n, x) for i, (f, n, x) in enumerate(items)],
                                 "line_id long, source_file string, line_no long, line string")


def test_tables_keep_the_types_of_their_rows(spark):
    first = spark.sql("SELECT 1L AS id, DATE'2020-07-04' AS day, CAST(NULL AS DOUBLE) AS share")
    wider = first.withColumn("at", F.lit("2020-07-04 13:05:00").cast("timestamp"))
    for fmt in ("json", "parquet"):
        for rows in (first, wider, wider):
            sinks.publish_table(spark, rows, f"analytics.types_{fmt}", fmt=fmt)
            table = spark.table(f"analytics.types_{fmt}")
            assert table.dtypes == rows.dtypes and table.collect() == rows.collect()


def test_csv_cells_read_back(spark):
    # Made-up cells: empty, missing, blank, quoted, broken over lines and the word for a missing cell.
    texts = ["", None, "  x ", 'say "hi", you', "two\nlines", "a\\", "\"\""]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, note string")
    for null_text in ("", "NULL"):
        for _ in range(2):
            path = sinks.write_csv(spark, rows, "analytics.cells_export", null_text)
            back = sinks.read_csv(spark, path, rows.schema, null_text)
            assert [r.note for r in back.orderBy("id").collect()] == texts
        assert spark.table("analytics.cells_export").count() == len(texts)


def test_gamelog_export_equals_records(spark, odd):
    back = load_jobs.gamelog_export(spark, odd)
    records = load_jobs.gamelog_ingest(spark, odd).select(*back.columns)
    assert len(back.columns) == 161
    assert back.exceptAll(records).isEmpty() and records.exceptAll(back).isEmpty()


def test_load_reports_print_counts_samples_and_joined_rows(spark, odd, capsys):
    load_jobs.init_load(spark, odd)
    printed = capsys.readouterr().out
    games = spark.read.parquet(f"{odd}/games.parquet").count()
    assert f"raw.gamestats: {games} rows" in printed and "raw.gamedayweather: " in printed
    assert printed.count("RECORD 4") == 2 and "|windspeed_10m_max|source_file" in printed
    game_jobs.load_validation(spark, odd)
    printed = capsys.readouterr().out
    assert f"games: {games} rows" in printed and printed.count("RECORD 4") == 2


def test_weather_lookup_publishes_gaps(spark, odd):
    archive_jobs.game_day_weather_lookup(spark, odd)
    expected = archive_jobs.weather_gap_report(spark, odd)
    found = spark.table("raw.weather_gaps").select(*expected.columns)
    assert sorted(found.collect()) == sorted(expected.collect())
