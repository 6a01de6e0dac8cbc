"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) on character n-grams. Families are classified one-vs-rest.
Languages within a family are classified one-vs-one, so each SVM trains on just two languages and learns the few
features that distinguish closely related ones. Each SVM is trained in its own task, and a text is scored only by
the pairwise classifiers of its predicted family.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from textlens.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    sliced_udf,
    iter_slices,
)
from textlens.llm.character_ngrams import NUM_BUCKETS, NgramCounter, SparseRows
from textlens.llm.columns import sanitize_text, with_struct_fields
from textlens.llm.linear_svm import fit_svm
from textlens.llm.staging import workspace
from textlens.operators.ranking import top_n

UNDETERMINED = "und"

# Common languages by family, as ISO 639-1 codes.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

# Maximum number of SVMs. Each takes 256 KB, which caps the model sent to the workers at 128 MB.
MOST_MACHINES = 512

# Minimum cosine similarity between mean vectors for an unlisted language to join another language's family.
_FAMILY_SIMILARITY_THRESHOLD = 0.7
# Full texts are too easy to separate for the model to generalize to short inputs, so each training example is
# augmented with excerpts of these word counts.
_EXCERPT_WORD_COUNTS = (1, 2, 5)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one classifier. ``normals`` holds one weight vector per pair of ``classes``, in ``combinations`` order."""

    classes: Sequence[str]
    normals: np.ndarray

    def decide(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes for each vector, and its minimum pairwise probability.

        Under squared hinge loss, a margin estimates ``2p − 1``. Ties go to the higher probability, then the first class.
        """
        votes = np.zeros((len(self.classes), len(vectors.sizes)))
        min_probs = np.ones(votes.shape)
        for weights, pair in zip(
            self.normals, combinations(range(len(self.classes)), 2), strict=True
        ):
            margins = vectors.times(weights).clip(-1, 1)
            for class_index, margin in zip(pair, (margins, -margins)):
                votes[class_index] += margin > 0
                min_probs[class_index] = np.minimum(
                    min_probs[class_index], (1 + margin) / 2
                )
        predictions = (2 * votes + min_probs).argmax(axis=0)
        return predictions, min_probs[predictions, np.arange(len(predictions))]


@dataclass(frozen=True)
class OneVsRestClassifier:
    """One-vs-rest classifier. ``normals`` holds one weight vector per class, or none if there is only one class."""

    classes: Sequence[str]
    normals: np.ndarray

    def decide(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and probability of the highest-margin class for each vector. Ties go to the first class."""
        margins = np.array(
            [vectors.times(weights) for weights in self.normals]
            or [np.ones(len(vectors.sizes))]
        )
        return margins.argmax(axis=0), (1 + margins.max(axis=0).clip(-1, 1)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``families``) and one language classifier per family (``languages``), in the same order."""

    families: OneVsRestClassifier
    languages: Sequence[OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        texts_per_language: int = 1000,
        cost: float = 1.0,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, using at most ``texts_per_language`` full texts per language.

        Texts are deduplicated and sampled by hash, so the result does not depend on row order. Rows with a
        null ``lang`` or no letters are ignored. A language missing from ``families`` is assigned to the family
        of the most similar language, or to a new family if none is similar enough. Raises ``ValueError`` if
        the languages require more than :data:`MOST_MACHINES` SVMs.
        """
        with workspace(documents.sparkSession, "languages") as stage:
            examples = stage(_sample_examples(documents, texts_per_language))
            centroids = _mean_vectors(examples)
            languages_by_family = _group_into_families(centroids, families)
            problem_groups = [
                [
                    (members, sorted(centroids.keys() - members))
                    for members in languages_by_family.values()
                    if len(languages_by_family) > 1
                ],
                *(
                    [([first], [second]) for first, second in combinations(members, 2)]
                    for members in languages_by_family.values()
                ),
            ]
            binary_problems = [problem for group in problem_groups for problem in group]
            _check_classifier_limit(len(binary_problems))
            weights = _train_svms(examples, binary_problems, texts_per_language, cost)
        family_weights, *pairwise_weights = np.split(
            weights, np.cumsum([len(group) for group in problem_groups])[:-1]
        )
        return cls(
            OneVsRestClassifier(list(languages_by_family), family_weights),
            list(
                map(OneVsOneClassifier, languages_by_family.values(), pairwise_weights)
            ),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and ``score`` (0 to 1) columns, computed only from the full ``text``.

        Texts that are null or have no letters get ``und``, a null family and a score of 0, as do all texts
        if the model has no languages. Rows are scored independently, so duplicate rows, null IDs and empty
        DataFrames need no special handling. Existing output columns are overwritten; all others are preserved.
        """
        classifier_params = [
            (classifier.classes, classifier.normals)
            for classifier in (self.families, *self.languages)
        ]
        get_predictor = cache_per_worker(
            documents.sparkSession, _build_predictor, classifier_params
        )
        predict_udf = sliced_udf(
            lambda texts: get_predictor()(texts),
            "struct<family:string,lang_pred:string,score:double>",
        )
        return with_struct_fields(documents, predict_udf(sanitize_text()))


def _build_predictor(
    contests: Sequence[tuple[Sequence[str], np.ndarray]],
) -> Callable[[pa.Array], pa.Array]:
    counter = NgramCounter()
    family_classifier = OneVsRestClassifier(*contests[0])
    language_classifiers = [OneVsOneClassifier(*params) for params in contests[1:]]

    def predict(texts: pa.Array) -> pa.Array:
        vectors = counter.vectors(texts)
        family = np.full(len(texts), None)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if language_classifiers:
            family_indices, family_probs = family_classifier.decide(vectors)
            for family_index, classifier in enumerate(language_classifiers):
                rows = np.flatnonzero(
                    (family_indices == family_index) & (vectors.sizes > 0)
                )
                language_indices, language_probs = classifier.decide(vectors.take(rows))
                family[rows] = family_classifier.classes[family_index]
                language[rows] = np.array(classifier.classes, object)[language_indices]
                score[rows] = family_probs[rows] * language_probs
        fields = [
            pa.array(family, pa.string()),
            pa.array(language, pa.string()),
            pa.array(score),
        ]
        return pa.StructArray.from_arrays(fields, ["family", "lang_pred", "score"])

    return predict


def _check_classifier_limit(num_classifiers: int) -> None:
    if num_classifiers > MOST_MACHINES:
        raise ValueError(f"these languages need more than {MOST_MACHINES} machines")


def _sample_examples(documents: DataFrame, texts_per_language: int) -> DataFrame:
    """Return ``lang, text, rank`` for the distinct texts with the lowest hashes in each language.

    Rows are prefiltered by hash, so only about ``texts_per_language`` texts per language are shuffled.
    """
    labelled = documents.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    valid = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = valid.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    sample_fraction = (1.5 * texts_per_language + 30) / approx_count_distinct("draw")
    fractions = (
        hashed.groupBy("lang")
        .agg(sample_fraction.alias("share"))
        .limit(MOST_MACHINES + 2)
        .toArrow()
    )
    _check_classifier_limit(len(fractions) - 1)
    candidates = hashed.join(
        broadcast(documents.sparkSession.createDataFrame(fractions)), "lang"
    ).filter("draw <= share")
    deduplicated = candidates.select("lang", "draw", "text").distinct()
    return top_n(deduplicated, ["lang"], ["draw", "text"], texts_per_language).drop(
        "draw"
    )


def _vectorize_texts(texts: pa.Array) -> SparseRows:
    counter = NgramCounter()
    parts = [counter.vectors(text_slice) for text_slice in iter_slices(texts)]
    sizes, buckets, weights = map(
        np.concatenate,
        zip(*((part.sizes, part.buckets, part.weights) for part in parts)),
    )
    return SparseRows(lengths_to_offsets(sizes), buckets, weights)


def _mean_vectors(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return the L2-normalized centroid of each language's examples."""

    def compute_centroid(texts: pa.Table) -> pa.Table:
        vectors = _vectorize_texts(texts["text"].combine_chunks())
        total = np.bincount(vectors.buckets, vectors.weights, NUM_BUCKETS).astype(
            np.float32
        )
        return pa.table(
            {
                "lang": texts["lang"][:1],
                "mean": [(total / np.linalg.norm(total)).tobytes()],
            }
        )

    centroids = examples.groupBy("lang").applyInArrow(
        compute_centroid, "lang string, mean binary"
    )
    return {
        language: np.frombuffer(vector, np.float32)
        for language, vector in centroids.collect()
    }


def _group_into_families(
    centroids: Mapping[str, np.ndarray], known_families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Group languages by family, with both families and languages sorted alphabetically."""
    family_by_language = {
        language: family
        for family, codes in known_families.items()
        for language in codes
        if language in centroids
    }
    for language in sorted(centroids.keys() - family_by_language.keys()):
        similarity, nearest = max(
            (
                (centroids[language] @ centroids[other], other)
                for other in family_by_language
            ),
            default=(0, None),
        )
        family_by_language[language] = (
            family_by_language[nearest]
            if similarity >= _FAMILY_SIMILARITY_THRESHOLD
            else language
        )
    languages_by_family: dict[str, list[str]] = {}
    for family, language in sorted(
        zip(family_by_language.values(), family_by_language)
    ):
        languages_by_family.setdefault(family, []).append(language)
    return languages_by_family


def _train_svms(
    examples: DataFrame,
    binary_problems: Sequence[tuple[Sequence[str], Sequence[str]]],
    texts_per_class: int,
    cost: float,
) -> np.ndarray:
    """Train one SVM per ``(positive languages, negative languages)`` pair and return the weight vectors as rows.

    The ``texts_per_class`` quota is split evenly among the languages of each class.
    """
    if not binary_problems:
        return np.zeros((0, NUM_BUCKETS), np.float32)
    assignments = [
        {
            "duel": problem_id,
            "sign": label,
            "lang": language,
            "quota": -(-texts_per_class // len(class_languages)),
        }
        for problem_id, problem in enumerate(binary_problems)
        for label, class_languages in zip((1, -1), problem)
        for language in class_languages
    ]

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
        texts = [
            sample
            for text in rows["text"].to_pylist()
            for sample in _augment_with_excerpts(text)
        ]
        labels = rows["sign"].to_numpy().repeat(1 + len(_EXCERPT_WORD_COUNTS))
        weights = fit_svm(
            _vectorize_texts(pa.array(texts, pa.large_string())), labels, cost
        )
        return pa.table(
            {"duel": rows["duel"][:1], "normal": [weights.astype(np.float32).tobytes()]}
        )

    assignments_df = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    training_df = examples.join(broadcast(assignments_df), "lang").filter(
        "rank <= quota"
    )
    models = sorted(
        training_df.groupBy("duel")
        .applyInArrow(train, "duel bigint, normal binary")
        .collect()
    )
    return np.stack([np.frombuffer(weights, np.float32) for _, weights in models])


def _augment_with_excerpts(text: str) -> list[str]:
    words, rng = text.split(), random.Random(text)
    starts = (
        rng.randrange(max(len(words) - length, 0) + 1)
        for length in _EXCERPT_WORD_COUNTS
    )
    return [
        text,
        *(
            " ".join(words[start : start + length])
            for start, length in zip(starts, _EXCERPT_WORD_COUNTS)
        ),
    ]
