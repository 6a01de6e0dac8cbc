"""Tests for query plan properties that affect scalability on a cluster but do not change results."""

import os
import re
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    repeat,
    sha2,
    when,
    xxhash64,
)

from tests.odd_tables import build_page_xml
from textlens import runtime
from textlens.operators import keywords, profiling
from textlens.operators.ranking import number_rows, top_n
from textlens.plans.wiki import extract_articles
from textlens.queries import corpus, reviews, search, wiki


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"- Exchange (?:hash|range|Single)", plan))


@pytest.fixture
def stored_plans(spark, plan, monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: plans.append(plan(df)) or write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan(df)) or checkpoint(df)
    )
    return plans


@pytest.mark.parametrize("query", [corpus.lemmatize, corpus.documents_to_terms])
def test_analysis_with_small_lexicon_does_not_shuffle_by_document(
    spark, tables, plan, query
):
    plan_text = plan(query(spark, tables))
    assert (
        count_shuffles(plan_text) == 0
        and "Generate" not in plan_text
        and "added_at" not in plan_text
    )


def test_tfidf_weighting_does_not_shuffle_and_materializes_matrix_once(
    spark, tables, stored_plans
):
    corpus.document_term_matrix(spark, tables)
    (weighting_plan,) = [
        plan_text for plan_text in stored_plans if "weights" in plan_text
    ]
    assert count_shuffles(weighting_plan) == 0


@pytest.mark.parametrize(
    "query", [corpus.approx_vocabulary, corpus.approx_corpus_profile]
)
def test_approximate_queries_shuffle_only_sketches(spark, tables, plan, query):
    plan_text = plan(query(spark, tables))
    assert (
        count_shuffles(plan_text)
        == len(re.findall(r"- Exchange (?:hash|Single).*\n.*partial_", plan_text))
        > 0
    )


def test_extract_articles_parses_dump_once_and_shuffles_xml_only_for_ties(
    spark, tmp_path, stored_plans
):
    def extraction_sorts_xml(*pages):
        (tmp_path / "dump.xml").write_text("".join(pages))
        stored_plans.clear()
        articles_df = extract_articles(
            spark, str(tmp_path / "dump.xml"), str(tmp_path / "out")
        )
        assert [row.text for row in articles_df.collect()] == ["newest"]
        assert sum("from_xml" in plan_text for plan_text in stored_plans) == 1
        return any(
            re.search("Window.*page_xml", plan_text) for plan_text in stored_plans
        )

    assert not extraction_sorts_xml(
        build_page_xml(1, 1, "older"),
        build_page_xml(1, 2, "newest"),
        build_page_xml(1, 2, "newest"),
    )
    assert extraction_sorts_xml(
        build_page_xml(1, 2, "a rival"), build_page_xml(1, 2, "newest")
    )


def test_similar_docs_projects_only_requested_documents_as_probes(
    spark, tables, run, stored_plans
):
    search.similar_docs(spark, tables)
    (probes_plan,) = [
        plan_text for plan_text in stored_plans if "source_id" in plan_text
    ]
    assert re.search(r"(?s)MapInArrow.*LeftSemi", probes_plan)


def test_filtering_pages_does_not_reparse_xml(spark, tables, plan):
    assert (
        plan(wiki.filter_articles(spark, tables).filter("verdict = 'article'")).count(
            "from_xml"
        )
        == 1
    )


def test_segmentation_and_hashing_add_no_shuffle(spark, tables, plan):
    plan_text = plan(reviews.hashed_term_counts(spark, tables))
    assert count_shuffles(plan_text) == 1 and plan_text.count("ArrowEvalPython") == 1


def test_group_keywords_segments_each_text_once(spark, tables, plan, monkeypatch):
    plans = []
    monkeypatch.setattr(
        keywords,
        "checkpoint",
        lambda df: plans.append(plan(df)) or runtime.checkpoint(df),
    )
    reviews.film_keywords(spark, tables)
    assert "".join(plans).count("ArrowEvalPython") == 1


def test_search_shuffles_only_top_matches_per_task(spark, tables, run, plan):
    plan_text = plan(search.docs_for_query(spark, tables))
    assert (
        count_shuffles(plan_text) == 1
        and "Join" not in plan_text
        and "Cartesian" not in plan_text
    )


def test_top_n_limits_skewed_group_before_shuffle(spark, plan):
    top_df = top_n(
        spark.range(1_000).withColumn("group", least("id", lit(1))),
        ["group"],
        [desc("id")],
        2,
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(top_df))
    assert sorted(top_df.collect()) == [(0, 0, 1), (998, 1, 2), (999, 1, 1)]


def test_row_numbers_are_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(
            spark.range(5_000).select(xxhash64("id").alias("key")), "key", "number"
        )
        assert [row.number for row in sorted(numbered_df.collect())] == list(
            range(5_000)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_frequent_terms_error_bounds_hold_when_sketch_overflows(spark):
    term = (
        when(col("id") % 4 == 0, floor(log2(col("id") + 1)))
        .otherwise(-col("id"))
        .cast("string")
    )
    documents_df = spark.range(40_000, numPartitions=8).select(
        array(term, term).alias("terms")
    )
    exact_counts = dict(
        documents_df.select(explode("terms")).groupBy("col").count().collect()
    )
    estimates = dict(profiling.frequent_terms(documents_df, share=0.02).collect())
    threshold = 0.02 * 80_000
    assert {
        term for term, count in exact_counts.items() if count > threshold
    } <= estimates.keys()
    assert all(
        exact_counts[term] >= threshold / 2
        and abs(n - exact_counts[term]) <= threshold / 4
        for term, n in estimates.items()
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, nothing_is_broadcast, plan
):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1_000))
    size = runtime.measure_size(lookup_df)
    assert size.rows == 100 and 100_000 < size.bytes < 110_000
    for threshold, should_broadcast in ((size.bytes, True), (size.bytes - 1, False)):
        spark.conf.set(runtime.BROADCAST_SETTING, threshold)
        assert (
            "Broadcast"
            in plan(spark.range(10).join(runtime.broadcast_if_small(lookup_df), "id"))
        ) == should_broadcast


def test_scratch_folder_is_created_under_configured_shared_folder(spark):
    shared_folder = spark.conf.get(runtime.CHECKPOINT_SETTING)
    scratch_folder = runtime.make_scratch_folder(spark, "trial").removeprefix("file:")
    assert scratch_folder.startswith(shared_folder + "/") and os.path.isdir(
        scratch_folder
    )


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_overlap_and_inherit_caller_context(spark):
    barrier = threading.Barrier(2, timeout=30)

    def step():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner"), os.path.dirname(
            runtime.make_temporary_path(spark)
        )

    spark.sparkContext.setLocalProperty("owner", "caller")
    with runtime.short_lived(spark):
        folder = os.path.dirname(runtime.make_temporary_path(spark))
        assert runtime.run_concurrently(spark, step, step) == [("caller", folder)] * 2


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_group_keywords_scales_partitions_with_data_size_without_changing_conf(
    spark, monkeypatch
):
    partition_counts = []
    original_conf = spark.conf.getAll

    def checkpoint_spy(df):
        partition_counts.append(
            (checkpointed_df := runtime.checkpoint(df)).rdd.getNumPartitions()
        )
        return checkpointed_df

    monkeypatch.setattr(keywords, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(keywords, "_TASK_BYTES", 1 << 18, raising=False)
    words = array(sha2(col("id").cast("string"), 512)).alias("words")
    texts_df = spark.range(60_000).select((col("id") % 3).alias("film_id"), words)
    assert keywords.group_keywords(texts_df, "film_id").count() == 30
    assert (
        partition_counts[0] > runtime.get_shuffle_partitions(spark)
        and spark.conf.getAll == original_conf
    )
