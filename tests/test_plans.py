"""Physical-plan properties that matter at scale."""

import re

from tickerlens.plans import posts, prices


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", plan)


def test_price_index_is_one_dedup_shuffle_and_one_symbol_shuffle(spark, sf001):
    plan = _plan(prices.price_index(spark, sf001))
    ex = _exchanges(plan)
    assert ex == ["hashpartitioning", "hashpartitioning"], ex
    assert "SinglePartition" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dedup_combines_map_side(spark, sf001):
    plan = _plan(prices.current_bars(spark, sf001))
    assert "partial_max_by" in plan
    plan = _plan(posts.dedup_statuses(spark, sf001))
    assert "partial_max_by" in plan


def test_uniqueness_check_adds_no_shuffle(spark, sf001):
    assert len(_exchanges(_plan(prices.load_bars(spark, sf001)))) == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(prices.price_index(spark, sf001))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"symbol", "trade_date", "high", "low", "close", "volume", "loaded_at"}


def test_post_reports_run_in_the_jvm(spark, sf001):
    for df in (posts.sentiment_counts(spark, sf001), posts.top_words(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_words_limits_groups_before_the_shuffle(spark, sf001):
    plan = _plan(posts.top_words(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_store_report_prunes_days(spark, odd):
    from tickerlens.plans import stores
    from tickerlens.plans.reports import store_pairs

    store = stores.ingest_posts(spark, odd)
    df = store_pairs(spark, store, posts.TRACKED_TAGS, posts.REPORT_START, posts.REPORT_END)
    plan = _plan(df)
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "day" in filters


def test_scoring_reads_staged_examples_and_sends_only_models(spark, sf0001):
    from tickerlens.plans import prices

    plan = prices.predict_close(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    sent = plan[plan.find("BroadcastExchange"):] if "BroadcastExchange" in plan else ""
    assert "features" not in sent
