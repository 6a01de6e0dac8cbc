"""Resolution of wiki redirect chains to their final target articles."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from textlens.operators.joins import lookup_join
from textlens.operators.wiki import ARTICLE, REDIRECT
from textlens.runtime import materialize

log = logging.getLogger(__name__)

NO_TARGET = "no_target"
MISSING = "missing"
CYCLE = "cycle"

# Estimated size of one intermediate redirect row: its ids, hop count and outcome.
_REDIRECT_ROW_BYTES = 80


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Return ``page_id, title, target, outcome, doc_id, hops`` per redirect in ``page_id, title, verdict, target``.

    Targets are matched by exact title, preferring articles and then the lowest id. The outcome is the verdict of
    the first non-redirect page in the chain, or else ``no_target``, ``missing`` or ``cycle``. ``doc_id`` and the
    number of ``hops`` are set only for redirects that resolve to an article.

    Chains are resolved by pointer jumping: each iteration replaces a redirect's pointer with its target's pointer,
    so a chain of a million redirects takes twenty iterations. Every iteration resolves at least one redirect in each
    unfinished acyclic chain, so once an iteration makes no progress, the remaining redirects lead into cycles.
    """
    redirects = pages.filter(col("verdict") == REDIRECT).select(
        "page_id", "title", "target"
    )
    is_pending = col("outcome") == REDIRECT
    results = [materialize(_first_hops(redirects, pages))]
    previous_count = None
    num_redirects = results[0].count()
    while (pending_count := results[-1].filter(is_pending).count()) not in (
        0,
        previous_count,
    ):
        pending = results[-1].filter(is_pending)
        previous_count = pending_count
        pointers = reduce(DataFrame.unionByName, results)
        results[-1:] = results[-1].filter(~is_pending), materialize(
            _jump_pointers(pending, pointers, num_redirects)
        )
    log.info("resolved redirects in %d rounds", len(results))

    is_article = col("outcome") == ARTICLE
    return redirects.join(reduce(DataFrame.unionByName, results), "page_id").select(
        *redirects.columns,
        when(is_pending, CYCLE).otherwise(col("outcome")).alias("outcome"),
        when(is_article, col("next_id")).alias("doc_id"),
        when(is_article, col("hops").cast("int")).alias("hops"),
    )


def follow_redirects(
    requests: DataFrame, resolved: DataFrame, articles: DataFrame
) -> DataFrame:
    """Replace each ``phrase`` that matches a redirect title, but no article title, with the resolved title."""
    titles = articles.select("doc_id", "title")
    aliases = resolved.dropna(subset=["doc_id"]).join(
        titles.select("title"), "title", "anti"
    )
    deduped = aliases.groupBy(col("title").alias("phrase")).agg(
        min_by("doc_id", "page_id").alias("doc_id")
    )
    targets = materialize(
        lookup_join(deduped, titles, "doc_id").select(
            "phrase", col("title").alias("_leads_to")
        )
    )
    joined = lookup_join(requests, targets, "phrase", "left")
    return joined.withColumn("phrase", coalesce("_leads_to", "phrase")).select(
        requests.columns
    )


def _first_hops(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``page_id, next_id, hops`` after one hop, with the target's verdict or a failure reason as ``outcome``."""
    preferred_page = F.min(struct(col("verdict") != ARTICLE, "page_id", "verdict"))
    pages_by_title = pages.groupBy(col("title").alias("target")).agg(
        preferred_page["page_id"].alias("next_id"),
        preferred_page["verdict"].alias("verdict"),
    )
    outcome = when(col("target").isNull(), NO_TARGET).otherwise(
        coalesce("verdict", lit(MISSING))
    )
    joined = lookup_join(
        redirects.select("page_id", "target"),
        materialize(pages_by_title),
        "target",
        "left",
    )
    return joined.select(
        "page_id",
        "next_id",
        lit(1).cast("bigint").alias("hops"),
        outcome.alias("outcome"),
    )


def _jump_pointers(
    pending: DataFrame, pointers: DataFrame, num_redirects: int
) -> DataFrame:
    current_hops = pending.select(
        "page_id", col("next_id").alias("via"), col("hops").alias("so_far")
    )
    next_hops = pointers.withColumnRenamed("page_id", "via")
    joined = lookup_join(
        current_hops, next_hops, "via", max_bytes=num_redirects * _REDIRECT_ROW_BYTES
    )
    return joined.select(
        "page_id", "next_id", (col("so_far") + col("hops")).alias("hops"), "outcome"
    )
