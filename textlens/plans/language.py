"""Batch jobs for lemma prediction, sentence splitting and part-of-speech tagging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textlens.operators import inflection, sentences, tagging
from textlens.runtime import materialize, short_lived
from textlens.sources.store import Store

log = logging.getLogger(__name__)


def predict_lemmas(
    documents: DataFrame, lexicon: DataFrame, tags: DataFrame | None, output_path: str
) -> DataFrame:
    """Fit suffix rules on the lexicon's training split and use them to predict the lemma of every word.

    Writes the tables ``guesses``, ``rules``, ``accuracy`` (including an identity baseline) and ``supplement``
    (words missing from the lexicon), and returns ``guesses``. ``tags`` is used only for evaluation.
    """
    spark = documents.sparkSession
    with short_lived(spark), Store(spark, output_path).commit() as commit:
        words = materialize(inflection.build_word_list(documents, lexicon, tags))
        rules = inflection.SuffixRules.fit(words.filter(col("side") == "train"))
        commit.replace("rules", rules.table)
        predictions = commit.replace("guesses", rules.predict(words))
        commit.replace("supplement", inflection.as_lexicon(predictions))
        for split_metrics in commit.replace(
            "accuracy", inflection.accuracy_by_split(predictions)
        ).collect():
            log.info(
                "%(words)d %(side)s words: %(accuracy).3f right, %(unchanged).3f if unchanged",
                split_metrics.asDict(),
            )
    return predictions


def split_corpus(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the corpus's ``abbreviations`` and ``sentences`` tables, and return ``sentences``."""
    with short_lived(documents.sparkSession), Store(
        documents.sparkSession, output_path
    ).commit() as commit:
        abbreviations = commit.replace(
            "abbreviations", sentences.learn_abbreviations(documents)
        )
        return commit.replace(
            "sentences", sentences.split_sentences(documents, abbreviations)
        )


def tag_corpus(
    documents: DataFrame, lexicon: DataFrame, tags: DataFrame | None, output_path: str
) -> DataFrame:
    """Write the corpus's ``abbreviations`` and ``tokens`` (with part of speech and lemma), and return ``tokens``.

    Sentence boundaries match :func:`split_corpus`, so the tagger keeps the context on both sides of "Dr.". The
    manually annotated ``tags`` treat every period as a sentence boundary, so their positions are remapped before training.
    """
    with short_lived(documents.sparkSession), Store(
        documents.sparkSession, output_path
    ).commit() as commit:
        abbreviations = commit.replace(
            "abbreviations", sentences.learn_abbreviations(documents)
        )
        masked_documents = materialize(
            sentences.mask_abbreviation_periods(documents, abbreviations)
        )
        remapped_tags = (
            None
            if tags is None
            else sentences.remap_tag_positions(tags, documents, masked_documents)
        )
        return commit.replace(
            "tokens",
            tagging.lemmatize_in_context(masked_documents, lexicon, remapped_tags),
        )
