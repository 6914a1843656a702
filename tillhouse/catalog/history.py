"""Run history reports on source freshness, test reliability and model build times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.catalog.nodes import (
    RESULT_ORDER,
    deduplicate_results,
    filter_nodes_by_type,
)
from tillhouse.functions.dates import microseconds_between
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import with_previous, with_running_totals
from tillhouse.quality.freshness import freshness_status
from tillhouse.sources.scratch import checkpointed


def summarize_freshness_history(manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Return check counts by status, maximum data age and last breach time for each source with a freshness threshold."""
    thresholds = col("warn_after_days"), col("error_after_days")
    sources = (
        filter_nodes_by_type(manifest, "source")
        .filter(coalesce(*thresholds).isNotNull())
        .select("node_id", *thresholds)
    )
    freshness_checks = deduplicate_results(
        lookup_join(results, sources, "node_id", "inner"),
        "max_loaded_at",
        *sources.columns[1:],
    )
    age = microseconds_between("max_loaded_at", "started_at")
    status = freshness_status(age, *thresholds)
    count_exprs = {
        "probes": count("*"),
        "passes": count_if(status == "pass"),
        "warnings": count_if(status == "warn"),
        "errors": count_if(status == "error"),
    }
    freshness_stats = freshness_checks.groupBy("node_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(age).alias("worst_age_microseconds"),
        F.max(when(status != "pass", col("started_at"))).alias("last_breach_at"),
    )
    source_summary = sources.select("node_id").join(freshness_stats, "node_id", "left")
    return source_summary.withColumns(
        {name: zero_if_null(name) for name in count_exprs}
    )


def summarize_test_reliability(manifest: DataFrame, results: DataFrame) -> DataFrame:
    """Return each test's failed run count, pass/fail transition count and current failure streak.

    Frequent transitions indicate a flaky test, and a long streak indicates a broken one. Warnings count
    as failures. Errors and skipped runs are ignored because they say nothing about data quality.
    """
    tests = filter_nodes_by_type(manifest, "test").select("node_id")
    test_results = lookup_join(
        results.filter(col("status").isin("pass", "warn", "fail")),
        tests,
        "node_id",
        "left_semi",
    )
    executions = checkpointed(
        deduplicate_results(
            test_results.withColumn("is_bad", col("status") != "pass"),
            "is_bad",
            "failures",
        )
    )
    is_failure = col("is_bad")
    sort_key = struct(*RESULT_ORDER)

    execution_stats = (
        with_previous(executions, ["node_id"], RESULT_ORDER, ["is_bad"])
        .groupBy("node_id")
        .agg(
            count("*").alias("executions"),
            count_if(is_failure).alias("bad_executions"),
            count_if(is_failure != col("previous.is_bad")).alias("flips"),
            F.max("failures").alias("max_failures"),
        )
    )
    last_pass = (
        executions.filter(~is_failure)
        .groupBy("node_id")
        .agg(F.max(sort_key).alias("last_pass"))
    )
    failure_streaks = (
        lookup_join(executions.filter(is_failure), last_pass, "node_id")
        .filter(col("last_pass").isNull() | (sort_key > col("last_pass")))
        .groupBy("node_id")
        .agg(
            count("*").alias("current_bad_streak"),
            F.min("started_at").alias("bad_since"),
        )
    )
    return execution_stats.join(failure_streaks, "node_id", "left").select(
        *execution_stats.drop("max_failures").columns,
        zero_if_null("current_bad_streak").alias("current_bad_streak"),
        "bad_since",
        "max_failures",
    )


def find_build_time_regressions(
    manifest: DataFrame,
    results: DataFrame,
    slowdown_factor: float = 2,
    min_prior_builds: int = 3,
) -> DataFrame:
    """Return models whose latest successful build took at least ``slowdown_factor`` times their prior median.

    The exact median is computed from running counts ordered by duration, so no task has to hold a
    model's entire history.
    """
    successful_results = results.filter(
        (col("status") == "success") & col("duration_ms").isNotNull()
    )
    models = filter_nodes_by_type(manifest, "model").select("node_id")
    builds = checkpointed(
        deduplicate_results(
            lookup_join(successful_results, models, "node_id", "left_semi"),
            "run_id",
            "duration_ms",
        )
    )
    latest_builds = builds.groupBy("node_id").agg(
        max_by(
            struct("result_id", "run_id", "duration_ms"), struct(*RESULT_ORDER)
        ).alias("latest"),
        (count("*") - 1).alias("earlier_builds"),
    )
    prior_builds = lookup_join(
        builds,
        latest_builds.filter(col("earlier_builds") >= min_prior_builds),
        "node_id",
        "inner",
    ).filter(col("result_id") != col("latest.result_id"))
    ranked_builds = with_running_totals(
        prior_builds, ["node_id"], ["duration_ms", "result_id"], {"rank": lit(1)}
    )
    is_median_row = (2 * col("rank") - col("earlier_builds")).between(0, 2)
    median_ms = col("usual_ms")
    latest_ms = col("latest_ms")
    return (
        ranked_builds.filter(is_median_row)
        .groupBy(
            "node_id",
            col("latest.run_id").alias("latest_run_id"),
            col("latest.duration_ms").alias("latest_ms"),
            "earlier_builds",
        )
        .agg(avg("duration_ms").alias("usual_ms"))
        .filter((median_ms > 0) & (latest_ms >= slowdown_factor * median_ms))
        .withColumn("slowdown", latest_ms / median_ms)
    )
