"""Edge cases of sampling, and a named view."""

from rowcheck import RuleSet
from rowcheck.operators import checks


def test_an_empty_sample_has_no_pass_rate(spark):
    rates = checks.sampled_pass_rates(spark.range(5), RuleSet([("small", "id < 3")]), 0.0, 1).collect()
    assert [(r.expectation, r.sampled_rows, r.pass_rate) for r in rates] == [("small", 0, None)]


def test_view_over_the_run_log(spark, root):
    from rowcheck.plans import building_blocks
    log = spark.read.parquet(f"{root}/sf0.001/dq_event_log.parquet").where("event_type = 'create_update'")
    expected = log.select("origin.pipeline_id", "origin.update_id").distinct().groupBy("pipeline_id").count().collect()
    assert sorted(building_blocks.temp_view_sql(spark, f"{root}/sf0.001").collect()) == sorted(expected)

