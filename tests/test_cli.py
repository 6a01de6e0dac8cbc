"""End-to-end CLI tests, from input files to output tables, using synthetic pages and reviews."""

import pytest

from tests.frames import create_df
from tests.odd_tables import build_page_xml
from textlens.cli import main
from textlens.operators.lsa import ConceptModel
from textlens.operators.search import DOCUMENT_DIRECTIONS
from textlens.plans.page_table import PageTable
from textlens.plans.serving import build_model_indexes, load_indexed_model
from textlens.sources.store import Store
from textlens.sources.tables import SCHEMAS

ARTICLES = {
    "Graph": "A '''graph''' has [[Vertex|nodes]] and edges. Graphs join nodes.{{stub}}",
    "Tree": "Trees are graphs whose edges join nodes without cycles.",
    "Cat": "Cats chase mice. The cat purrs.",
    "Dog": "Dogs chase cats.",
}


@pytest.fixture
def dump(tmp_path):
    pages = [
        build_page_xml(n, 1, text, title)
        for n, (title, text) in enumerate(ARTICLES.items())
    ]
    (tmp_path / "dump.xml").write_text(
        f"<mediawiki>{''.join(pages)}<page>a & b</page></mediawiki>"
    )
    return str(tmp_path / "dump.xml")


def parquet(spark, path, rows, schema_name):
    create_df(spark, rows, SCHEMAS[schema_name]).write.parquet(str(path))
    return str(path)


@pytest.mark.parametrize("arguments", [[], ["no-such-dump.xml", "unused"]])
def test_missing_path_exits_with_usage_message(spark, capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["wiki-lsa", *arguments])
    assert exc_info.value.code == 2 and "usage" in capsys.readouterr().err


def test_rerunning_job_is_idempotent(spark, dump, tmp_path, capsys):
    output = str(tmp_path / "out")
    for command in ("wiki-articles", "wiki-articles", "wiki-terms", "wiki-matrix"):
        main([command, dump, output])
    store = Store(spark, output)
    assert sorted(row.title for row in store.read("articles").collect()) == sorted(
        ARTICLES
    )
    assert store.read("article_terms").filter("title = 'Dog'").first().terms == [
        "dog",
        "chase",
        "cat",
    ]
    assert store.read("titles").count() == store.properties["analysed"] == 4
    main(["show", output, "quarantine"])
    assert "<page>a & b</page>" in capsys.readouterr().out


def test_lsa_search_end_to_end(spark, dump, tmp_path):
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "answers")
    main(["wiki-lsa", dump, model_path, "--concepts", "2", "--vocabulary-size", "10"])
    model = ConceptModel.load(spark, model_path)
    assert (len(model.sigmas), model.terms.count()) == (2, 10)
    requests = parquet(
        spark,
        tmp_path / "requests",
        [(1, "docs_for_term", "dog", None)],
        "saved_probes",
    )
    main(["search", model_path, requests, output])
    assert {
        row.name
        for row in Store(spark, output).read("answers").filter("rank <= 2").collect()
    } == {"Cat", "Dog"}


def test_load_pages_and_merge_edits(spark, dump, tmp_path):
    output = str(tmp_path / "pages")
    edits = parquet(
        spark,
        tmp_path / "edits",
        [(1, None, build_page_xml(0, 2, "#REDIRECT"))],
        "page_edits",
    )
    main(["load-pages", dump, output])
    main(["merge-edits", edits, output])
    assert sorted(
        row.title for row in PageTable(spark, output).articles().collect()
    ) == ["Cat", "Dog", "Tree"]


def test_review_classification_end_to_end(spark, tmp_path):
    lines = [
        f"{review}{n}"
        for n, review in enumerate(["5 故事很精彩", "1\t节奏太慢", "4 还不错"] * 20)
    ]
    (tmp_path / "reviews.txt").write_text("\r\n".join(lines * 2))
    (tmp_path / "words.txt").write_text("故事\n精彩\n节奏\n太慢\n")
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "out")
    main(
        [
            "train-reviews",
            str(tmp_path / "reviews.txt"),
            str(tmp_path / "words.txt"),
            model_path,
            "--smart",
        ]
    )
    report = Store(spark, model_path).read("evaluation").first()
    assert (report.train_rows + report.test_rows, report.accuracy) == (40, 1.0)

    rows = [(1, None, None, None, "很精彩"), (2, None, None, None, "太慢 太慢")] * 2
    posts = parquet(spark, tmp_path / "posts", rows, "unrated_reviews")
    for _ in range(2):
        main(["classify-reviews", model_path, posts, output])
    assert sorted(
        Store(spark, output)
        .read("predictions")
        .select("post_id", "predicted")
        .collect()
    ) == [(1, 5), (2, 1)]


def test_refresh_index_applies_edits(spark, dump, tmp_path):
    index_path = str(tmp_path / "index")
    main(["build-index", dump, index_path, "--concepts", "2"])
    edits = [
        (1, None, build_page_xml(0, 2, "")),
        (2, None, build_page_xml(9, 1, "Mice chase dogs.", "Mouse")),
    ]
    main(
        [
            "refresh-index",
            index_path,
            parquet(spark, tmp_path / "edits", edits, "page_edits"),
        ]
    )
    assert {
        row.title for row in ConceptModel.load(spark, index_path).documents.collect()
    } == {"Tree", "Cat", "Dog", "Mouse"}


def test_indexed_model_resolves_redirects_and_drops_stale_indexes(
    spark, dump, tmp_path
):
    model_path, redirects, output = (
        str(tmp_path / name) for name in ("model", "redirects", "answers")
    )
    with open(dump, "a") as file:
        file.write(
            build_page_xml(7, 1, "#REDIRECT [[Hound]]", "Puppy")
            + build_page_xml(8, 1, "#REDIRECT [[Dog]]", "Hound")
        )
    main(["wiki-lsa", dump, model_path, "--concepts", "2"])
    main(["wiki-redirects", dump, redirects])
    assert list(
        build_model_indexes(spark, model_path, spaces=[DOCUMENT_DIRECTIONS]).indexes
    ) == [DOCUMENT_DIRECTIONS]
    requests = parquet(
        spark,
        tmp_path / "requests",
        [(1, "similar_docs", "Puppy", None)],
        "saved_probes",
    )
    main(["search", model_path, requests, output, "--redirects", redirects])
    top_hits = Store(spark, output).read("answers").filter("rank <= 2").collect()
    assert {(row.source_id, row.name) for row in top_hits} == {(3, "Cat"), (3, "Dog")}

    ConceptModel.load(spark, model_path).save(model_path)
    assert load_indexed_model(spark, model_path).indexes == {}


def test_keyword_search_end_to_end(spark, tmp_path):
    rows = [(n, title, text, None) for n, (title, text) in enumerate(ARTICLES.items())]
    index_path = str(tmp_path / "index")
    output = str(tmp_path / "answers")
    main(
        [
            "index-keywords",
            parquet(spark, tmp_path / "documents", rows, "corpus_docs"),
            index_path,
        ]
    )
    requests = parquet(
        spark,
        tmp_path / "requests",
        [(1, "docs_for_query", None, ["dog", "cat"])],
        "saved_probes",
    )
    main(["search-keywords", index_path, requests, output])
    assert sorted(
        row[1:4] for row in Store(spark, output).read("answers").collect()
    ) == [(1, 3, 2), (2, 2, 1)]
