"""Topic coherence of concepts, based on document co-occurrence of their top terms (Bouma, 2009)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    avg,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    lit,
    log,
    parse_json,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    variant_get,
    when,
)

from textlens.operators.lsa import ConceptModel
from textlens.operators.ranking import TOP_N
from textlens.operators.tfidf import TermMatrix
from textlens.runtime import checkpoint


def concept_coherence(
    model: ConceptModel, matrix: TermMatrix, n: int = TOP_N
) -> DataFrame:
    """Return each ``concept`` with its top ``n`` ``terms`` and their ``coherence``, null for fewer than two terms.

    Coherence is the mean normalised pointwise mutual information (NPMI) over all term pairs, from -1 (never
    co-occur) to 1 (always co-occur). A single pass counts documents by the subset of each concept's terms they
    contain, so a task shuffles at most ``2**n`` rows per concept.
    """
    ranked = sort_array(collect_list(struct("rank", "term_id", "term")))
    top_terms = model.top_terms(len(model.sigmas), n).groupBy("concept")
    top_terms = checkpoint(
        top_terms.agg(ranked["term_id"].alias("ids"), ranked["term"].alias("terms"))
    )
    id_lists = [row.ids for row in sorted(top_terms.select("concept", "ids").collect())]
    top_term_ids = variant_get(parse_json(lit(str(id_lists))), "$", "array<array<int>>")

    subsets = transform(top_term_ids, lambda ids: array_intersect(ids, "leading"))
    subset_counts = (
        matrix.rows.select(
            array_intersect(flatten(top_term_ids), "term_ids").alias("leading")
        )
        .select(posexplode_outer(subsets).alias("concept", "held"))
        .groupBy("concept", "held")
        .count()
    )
    index_pairs = [
        list(pair)
        for pair in combinations(range(len(id_lists[0]) if id_lists else 0), 2)
    ]
    pairs = subset_counts.withColumn(
        "pair", explode(from_json(lit(str(index_pairs)), "array<array<int>>"))
    )
    has_a, has_b = (
        array_contains("held", top_term_ids[col("concept")][col("pair")[i]])
        for i in (0, 1)
    )
    count_a, count_b, count_ab = (
        F.sum(col("count") * flag.cast("double"))
        for flag in (has_a, has_b, has_a & has_b)
    )
    num_docs = F.sum("count")
    npmi = (
        when(count_ab == 0, -1.0)
        .when(count_ab == num_docs, 1.0)
        .otherwise(
            log(count_ab * num_docs / (count_a * count_b)) / log(num_docs / count_ab)
        )
    )
    scores = pairs.groupBy("concept", "pair").agg(npmi.alias("score"))
    return top_terms.drop("ids").join(
        scores.groupBy("concept").agg(avg("score").alias("coherence")),
        "concept",
        "left",
    )
