"""Toxicity scoring of deobfuscated text.

Toxicity usually depends on a few words regardless of text length, so the model is a noisy OR: it learns
marker words from labelled texts and treats each marker in a text as an independent chance that the text
is toxic. Only whole words are matched, so "work" is not confused with "worthless".
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    product,
    regexp_extract_all,
    size,
    struct,
    tanh,
    transform,
    xxhash64,
)

from textlens.llm.batches import cache_per_worker, sliced_udf
from textlens.llm.columns import (
    digest,
    doc_id,
    indices,
    unpack_row,
    pack_row,
    sanitize_text,
    with_struct_fields,
)
from textlens.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_text,
)
from textlens.llm.staging import materialize
from textlens.operators.joins import lookup_join
from textlens.runtime import (
    broadcast_if_small,
    measure_size,
    get_worker_broadcast_limit,
)

THRESHOLD = 0.7
MAX_LABELS = 4_000_000

# Equivalent Python and Java regexes for a run of letters.
_WORD_IN_TASK = re.compile(r"[^\W\d_]+")
_WORD_IN_PLAN = r"[\p{L}\p{Nl}\p{No}]+"
# Sentinel word added to every labelled text, so its counts are the two class totals.
_ANY_TEXT = ""
# Priors: the odds that a word is a marker, and the probability that a text containing a marker is toxic.
_MARKER_PRIOR_ODDS = 1e-3
_MARKER_PRECISION = 0.98
_MIN_PRECISION = 0.85
# Smoothing added to every word's clean count, so that a single rare marker cannot flag a text as toxic.
_PRIOR_PSEUDOCOUNT = 5
_DEDUP_SHINGLE_WIDTH = 5
_DEDUP_ROUNDS = 3
# Approximate ratio of a Python dict's memory use to the measured size of its short words.
_DICTIONARY_OVERHEAD = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, and a materialized table of each marker ``word`` and its ``strength``."""

    character_costs: np.ndarray
    markers: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
    ) -> ToxicityModel:
        """Fit the character model on all documents, and learn the markers from the labelled ones.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null ids, null labels and labels without a document
        are ignored; conflicting labels resolve to toxic. Labels are downsampled by id hash to at most about
        ``max_labels``, so that their texts can be fetched without shuffling the corpus. The number of markers
        is not capped. Unless both classes are present, no markers are learned and all scores are 0.
        """
        costs = fit_character_model(documents)
        is_sampled = xxhash64(doc_id()) / 2.0**64 + 0.5 <= max_labels / max(
            labels.count(), 1
        )
        sampled_labels = (
            labels.filter(is_sampled)
            .groupBy(doc_id())
            .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        )
        words = _restored_words(documents, costs)

        def select_examples(toxic: bool) -> DataFrame:
            class_labels = broadcast_if_small(
                sampled_labels.filter(col("toxic") == toxic)
            )
            texts = documents.select(doc_id(), "text").join(class_labels, "doc_id")
            return texts.select("doc_id", "toxic", words.alias("words"))

        word_counts = (
            _drop_near_duplicates(select_examples(True))
            .unionByName(select_examples(False))
            .select(
                "toxic", explode(array_union("words", lit([_ANY_TEXT]))).alias("word")
            )
            .groupBy("word")
            .agg(
                count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
            )
        )
        is_precise = col("toxic") >= greatest(
            lit(2), _MIN_PRECISION * (col("toxic") + col("clean"))
        )
        is_total = col("word") == _ANY_TEXT
        marker_counts = materialize(
            word_counts.filter(is_precise | is_total), "markers"
        )
        num_toxic, num_clean = marker_counts.filter(is_total).select(
            "toxic", "clean"
        ).first() or (0, 0)
        if not (num_toxic and num_clean):
            return cls(
                costs, marker_counts.limit(0).select("word", lit(0.0).alias("strength"))
            )
        strength = _marker_strength(base_rate=num_toxic / (num_toxic + num_clean))
        return cls(
            costs,
            marker_counts.filter(~is_total).select("word", strength.alias("strength")),
        )

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1, computed only from the full ``text``, and ``predicted`` (0 or 1).

        Returns one row per input row, including duplicates and rows with null ids; empty input returns no rows.
        A null or empty text scores 0, and a score equal to ``threshold`` counts as toxic. Existing columns with
        the output names are overwritten, and others are preserved. If the marker table is small enough, it is
        broadcast to avoid a shuffle; otherwise it is joined to the texts' words, with the same result.
        """
        spark = documents.sparkSession
        if measure_size(
            self.markers
        ).bytes * _DICTIONARY_OVERHEAD <= get_worker_broadcast_limit(spark):
            markers = dict(zip(*self.markers.toArrow().to_pydict().values()))
            get_scorer = cache_per_worker(
                spark, _make_scorer, self.character_costs, markers
            )
            score_udf = sliced_udf(
                lambda texts: pa.array(
                    map(get_scorer(), texts.to_pylist()), pa.float64()
                ),
                "double",
            )
            scored_df = with_struct_fields(
                documents, struct(score_udf(sanitize_text()).alias("score"))
            )
        else:
            scored_df = self._score_by_join(documents)
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def _score_by_join(self, documents: DataFrame) -> DataFrame:
        text_id = digest(sanitize_text()).alias("text_id")
        word = explode_outer(
            array_distinct(_restored_words(documents, self.character_costs))
        ).alias("word")
        matched_markers = lookup_join(
            documents.select(text_id, word), self.markers, "word", costly=True
        ).distinct()
        scores = matched_markers.groupBy("text_id").agg(
            (1 - product(1 - col("strength"))).alias("score")
        )
        scored_df = lookup_join(
            documents.select(pack_row(), text_id),
            materialize(scores, "toxicity"),
            "text_id",
            "left",
        )
        return unpack_row(scored_df, score=coalesce("score", lit(0.0)))


def _restored_words(documents: DataFrame, costs: np.ndarray) -> Column:
    return regexp_extract_all(
        deobfuscate_text(documents.sparkSession, costs), lit(_WORD_IN_PLAN), 0
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples so that rare words in a repeated toxic text are not mistaken for markers.

    Deduplication is approximate: each round keeps one text per MinHash value over word shingles.
    """
    words = col("words")
    shingle_starts = indices(greatest(size(words) - (_DEDUP_SHINGLE_WIDTH - 1), lit(1)))

    def minhash(seed: Column) -> Column:
        return array_min(
            transform(
                shingle_starts,
                lambda start: xxhash64(
                    seed, F.slice(words, start + 1, _DEDUP_SHINGLE_WIDTH)
                ),
            )
        )

    for seed in map(lit, range(_DEDUP_ROUNDS)):
        first_row = F.min(struct(*examples.columns)).alias("first")
        examples = (
            examples.withColumn("family", minhash(seed))
            .groupBy("family")
            .agg(first_row)
            .select("first.*")
        )
    return examples


def _marker_strength(base_rate: float) -> Column:
    """Return the posterior probability that a word is a marker, multiplied by its smoothed precision."""
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = toxic * math.log(_MARKER_PRECISION / base_rate)
    log_likelihood_ratio += clean * math.log((1 - _MARKER_PRECISION) / (1 - base_rate))
    posterior = (
        1 + tanh((math.log(_MARKER_PRIOR_ODDS) + log_likelihood_ratio) / 2)
    ) / 2
    return posterior * toxic / (toxic + clean + _PRIOR_PSEUDOCOUNT)


def _make_scorer(
    costs: np.ndarray, markers: Mapping[str, float]
) -> Callable[[str], float]:
    deobfuscator = Deobfuscator(costs)

    def score(text: str) -> float:
        matched_markers = markers.keys() & _WORD_IN_TASK.findall(
            deobfuscator.restore(text)
        )
        return 1.0 - math.prod(1.0 - markers[word] for word in sorted(matched_markers))

    return score
