"""Command-line interface for the batch jobs. Run with ``python -m textlens <command> …`` or spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textlens.operators.lsa import CONCEPTS
from textlens.operators.postings import KeywordIndex
from textlens.operators.rating import SMOOTHING
from textlens.operators.retrieval import CANDIDATE_SIZES
from textlens.operators.search import keyword_search
from textlens.operators.tfidf import VOCABULARY_SIZE
from textlens.plans import corpus, language, reviews, serving, wiki
from textlens.plans.inputs import UsageError, load_analyzer, require_path
from textlens.plans.page_table import PageTable
from textlens.plans.search_index import SearchIndex
from textlens.session import session_builder
from textlens.sources.lines import read_words
from textlens.sources.store import Store
from textlens.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("textlens").setLevel(logging.INFO)
    spark = session_builder().config(map=dict(options.conf)).getOrCreate()
    try:
        result_df = options.command(spark, options)
    except UsageError as error:
        parser.error(str(error))
    result_df.show(options.show, truncate=120)


def wiki_articles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract a table of plain-text articles from a wiki dump."""
    return wiki.extract_articles(spark, options.dump, options.output)


def wiki_terms(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract a table of each article's terms from a wiki dump."""
    return wiki.extract_terms(
        spark,
        options.dump,
        options.output,
        options.stop_words,
        _read_lexicon(spark, options),
    )


def wiki_matrix(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a TF-IDF matrix, with its vocabulary and titles, from a wiki dump."""
    args = (options.stop_words, _read_lexicon(spark, options), options.vocabulary_size)
    return wiki.build_matrix(
        spark, options.dump, options.output, *args
    ).vocabulary.orderBy("term_id")


def wiki_lsa(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save a concept model on a wiki dump, and show its top concepts."""
    args = (
        options.stop_words,
        _read_lexicon(spark, options),
        options.vocabulary_size,
        options.concepts,
    )
    return (
        wiki.build_concept_model(spark, options.dump, options.output, *args)
        .summary()
        .orderBy("concept")
    )


def search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a table of search requests against a saved concept model."""
    model = require_path(spark, options.model, "a model")
    requests_df = _read_table(spark, options.requests, "saved_probes")
    redirects_df = (
        Store(spark, options.redirects).read("redirects") if options.redirects else None
    )
    return corpus.answer_requests(
        model, requests_df, "probe_id", options.output, redirects=redirects_df
    )


def index_model(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build vector indexes for a saved concept model so that later searches avoid a full scan."""
    return serving.build_model_indexes(
        spark, require_path(spark, options.model, "a model")
    ).concepts()


def index_keywords(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build and save an inverted index for a table of documents."""
    args = (options.stop_words, _read_lexicon(spark, options), options.vocabulary_size)
    matrix = corpus.build_matrix(
        _read_table(spark, options.documents, "corpus_docs"), *args
    )
    return KeywordIndex.build(matrix, options.output).vocabulary.orderBy("term_id")


def search_keywords(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a table of term lists from the posting lists that index-keywords stored."""
    index = KeywordIndex(spark, require_path(spark, options.index, "an index"))
    requests_df = _read_table(spark, options.requests, "saved_probes")
    with Store(spark, options.output).commit() as commit:
        return commit.replace("answers", keyword_search(index, requests_df, "probe_id"))


def wiki_redirects(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resolve each redirect in a wiki dump to its final article, and count the outcomes."""
    return (
        wiki.resolve_redirects(spark, options.dump, options.output)
        .groupBy("outcome")
        .count()
    )


def wiki_drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit a wiki's concept model before and after applying edits, and show the concepts that changed most."""
    args = (
        options.stop_words,
        _read_lexicon(spark, options),
        options.vocabulary_size,
        options.concepts,
    )
    edits_df = _read_table(spark, options.edits, "page_edits")
    return wiki.refit_after_edits(
        spark, options.dump, edits_df, options.output, *args
    ).orderBy("covered")


def split_sentences(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Learn abbreviations from a table of documents, and split the documents into sentences."""
    return language.split_corpus(
        _read_table(spark, options.documents, "corpus_docs"), options.output
    )


def guess_lemmas(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict lemmas for words missing from the lexicon, and show the prediction accuracy."""
    documents_df = _read_table(spark, options.documents, "corpus_docs")
    language.predict_lemmas(
        documents_df, _read_lexicon(spark, options), None, options.output
    )
    return Store(spark, options.output).read("accuracy")


def guessed_matrix(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build a TF-IDF matrix from a table of documents, predicting lemmas for words missing from the lexicon."""
    args = (
        _read_lexicon(spark, options),
        options.output,
        options.stop_words,
        options.vocabulary_size,
    )
    matrix = corpus.build_guessed_matrix(
        _read_table(spark, options.documents, "corpus_docs"), *args
    )
    return matrix.vocabulary.orderBy("term_id")


def tag_words(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tag each token in a table of documents with its part of speech and lemma, using the full sentence as context."""
    documents_df = _read_table(spark, options.documents, "corpus_docs")
    tags_df = _read_table(spark, options.tags, "token_tags") if options.tags else None
    return language.tag_corpus(
        documents_df, _read_lexicon(spark, options), tags_df, options.output
    )


def choose_concepts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare retrieval quality for different numbers of concepts, using editors' topic labels as ground truth."""
    args = (options.stop_words, _read_lexicon(spark, options), options.vocabulary_size)
    documents_df = _read_table(spark, options.documents, "corpus_docs")
    labels_df = _read_table(spark, options.labels, "doc_topics")
    corpus.choose_concepts(
        corpus.build_matrix(documents_df, *args),
        labels_df,
        options.output,
        options.sizes,
    )
    return Store(spark, options.output).read("by_size").orderBy("k")


def load_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Initialize a table of current pages from a wiki dump."""
    table = PageTable(spark, options.output)
    table.load_dump(wiki.read_dump(spark, options.dump))
    return table.pages().groupBy("verdict").count()


def merge_edits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert newer page revisions into a table of current pages."""
    table = PageTable(spark, options.output)
    table.merge(_read_table(spark, options.edits, "page_edits"))
    return table.pages().groupBy("verdict").count()


def build_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit and save a concept model on a wiki dump, with support for incremental updates."""
    blocks_df = wiki.read_dump(spark, options.dump)
    index = SearchIndex(
        spark,
        options.output,
        load_analyzer(spark, options.stop_words, _read_lexicon(spark, options)),
    )
    index.build(blocks_df, options.vocabulary_size, options.concepts)
    return index.model().summary().orderBy("concept")


def refresh_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fold newer page revisions into a model created by build-index. Pass the same stop words and lexicon."""
    model_path = require_path(spark, options.model, "a model")
    edits_df = _read_table(spark, options.edits, "page_edits")
    index = SearchIndex(
        spark,
        model_path,
        load_analyzer(spark, options.stop_words, _read_lexicon(spark, options)),
    )
    index.refresh(edits_df)
    return index.model().documents.groupBy("folded").count()


def train_reviews(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and save a rating model, and show its accuracy on held-out reviews."""
    dictionary = read_words(
        spark, require_path(spark, options.dictionary, "a dictionary")
    )
    settings = {
        "smoothing": options.smoothing,
        "strict": not options.spaced,
        "smart": options.smart,
    }
    return reviews.train_classifier(
        spark, options.reviews, dictionary, options.output, **settings
    )


def classify_reviews(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict and store the ratings of unrated posts with a saved rating model."""
    model_path = require_path(spark, options.model, "a model")
    posts_df = _read_table(spark, options.posts, "unrated_reviews")
    return reviews.classify_posts(
        model_path, posts_df, options.output, apply_idf=options.apply_idf
    )


def show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first rows of a table in an output folder."""
    return Store(spark, require_path(spark, options.output, "an output folder")).read(
        options.table
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "dump": {"help": "the dump's XML files"},
    "model": {"help": "a folder that a model was saved to"},
    "output": {"help": "the output folder"},
    "table": {"help": "the table's name"},
    "requests": {"help": "Parquet: probe_id, kind, phrase, terms"},
    "index": {"help": "a folder that index-keywords wrote"},
    "documents": {"help": "Parquet: doc_id, title, text"},
    "labels": {"help": "Parquet: doc_id, topic, labelled_at"},
    "lexicon": {"help": "Parquet: form, lemma, freq"},
    "edits": {"help": "Parquet: edit_id, page_xml"},
    "posts": {"help": "Parquet: post_id, film_id, text"},
    "reviews": {"help": "text files with one '<rating> <text>' per line"},
    "dictionary": {"help": "a text file with one Han word per line"},
    "--stop-words": {
        "help": "a text file with one word per line (default: an English list)"
    },
    "--lexicon": {
        "help": "Parquet: form, lemma, freq (default: English spelling rules)"
    },
    "--tags": {
        "help": "Parquet: doc_id, sentence_no, position, token, word_class, to learn from"
    },
    "--vocabulary-size": {
        "type": int,
        "default": VOCABULARY_SIZE,
        "help": "default: %(default)s",
    },
    "--concepts": {"type": int, "default": CONCEPTS, "help": "default: %(default)s"},
    "--sizes": {
        "type": int,
        "nargs": "+",
        "default": CANDIDATE_SIZES,
        "help": "default: %(default)s",
    },
    "--redirects": {
        "help": "an output folder of wiki-redirects, whose titles then stand for their articles"
    },
    "--smoothing": {
        "type": float,
        "default": SMOOTHING,
        "help": "default: %(default)s",
    },
    "--spaced": {"action": "store_true", "help": "allow white space within a review"},
    "--smart": {
        "action": "store_true",
        "help": "settle overlapping words over whole runs, not by longest match",
    },
    "--apply-idf": {
        "action": "store_true",
        "help": "weight the posts' words like those of the training set",
    },
    "--conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "a Spark setting, as NAME=VALUE",
    },
    "--show": {
        "type": int,
        "default": 10,
        "help": "rows of the result to print (default: %(default)s)",
    },
}

_COMMANDS = {
    wiki_articles: "dump output",
    wiki_terms: "dump output --stop-words --lexicon",
    wiki_matrix: "dump output --stop-words --lexicon --vocabulary-size",
    wiki_lsa: "dump output --stop-words --lexicon --vocabulary-size --concepts",
    wiki_redirects: "dump output",
    wiki_drift: "dump edits output --stop-words --lexicon --vocabulary-size --concepts",
    search: "model requests output --redirects",
    index_model: "model",
    index_keywords: "documents output --stop-words --lexicon --vocabulary-size",
    search_keywords: "index requests output",
    split_sentences: "documents output",
    guess_lemmas: "documents lexicon output",
    guessed_matrix: "documents lexicon output --stop-words --vocabulary-size",
    tag_words: "documents lexicon output --tags",
    choose_concepts: "documents labels output --stop-words --lexicon --vocabulary-size --sizes",
    load_pages: "dump output",
    merge_edits: "edits output",
    build_index: "dump output --stop-words --lexicon --vocabulary-size --concepts",
    refresh_index: "model edits --stop-words --lexicon",
    train_reviews: "reviews dictionary output --smoothing --spaced --smart",
    classify_reviews: "model posts output --apply-idf",
    show: "output table",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textlens", description="Text analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in (*arg_names.split(), "--conf", "--show"):
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _read_table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(
        require_path(spark, path, "a Parquet table")
    )


def _read_lexicon(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return (
        _read_table(spark, options.lexicon, "lemma_forms") if options.lexicon else None
    )
