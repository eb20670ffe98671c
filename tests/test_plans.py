"""Physical plans: pruned scans, pushed filters, JVM-only expressions, single scans."""

from __future__ import annotations

from cadenza.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.genre_popularity(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<popularity:string,track_genre:string>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_speech_ratio_scans_once(spark, data_dir):
    plan = _plan(jobs.speech_instrumental_ratio(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1


def test_partial_aggregation_before_shuffle(spark, data_dir):
    plan = _plan(jobs.genre_report_card(spark, f"{data_dir}/sf0.001"))
    assert "partial_avg" in plan and "Exchange" in plan


def test_search_reports_count_terms_before_the_join(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        misses = _plan(jobs.unmatched_search_terms(spark, f"{data_dir}/sf0.001"))
        top = _plan(jobs.top_requested_tracks(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "partial_count" in misses and "partial_count" in top
    assert "ReadSchema: struct<track_name:string>" in misses
    assert "ReadSchema: struct<track_id:string,track_name:string>" in top


def test_first_per_name_limits_before_shuffle(spark, data_dir):
    df = jobs.first_track_per_name(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_typed_table_gets_pushdown(spark, data_dir):
    from cadenza.operators import reports, tiers
    jobs.typed_catalog_build(spark, f"{data_dir}/sf0.001")
    high = _plan(tiers.tier(spark.table(jobs.CATALOG_TABLE), "high"))
    assert "GreaterThan(popularity,80)" in high
    metre = _plan(reports.in_metre(spark.table(jobs.CATALOG_TABLE)))
    assert "EqualTo(time_signature,4)" in metre
