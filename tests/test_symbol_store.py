from barscope.plans.bars import clean_market_bars
from barscope.plans.symbol_store import store_by_symbol, stored_indicators


def test_indicators_of_stored_bars_need_no_shuffle(spark, data_dir, tmp_out):
    bars = clean_market_bars(spark, f"{data_dir}/odd", "nyse")
    store_by_symbol(bars, "bars_for_a_test", f"{tmp_out}/bars", buckets=4)
    ind = stored_indicators(spark, "bars_for_a_test", "nyse")
    assert ind.count() == bars.count()
    plan = ind._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    spark.sql("drop table bars_for_a_test")
