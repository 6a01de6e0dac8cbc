"""Brute-force reference implementations in plain Python and dense NumPy, used to compute expected results."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache, cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import regex

NUM_BUCKETS = 1 << 20
WHITESPACE = " \t\n\x0b\f\r"
_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+(?:[-'’][\p{L}\p{Nd}]+)*"


def tokens(text):
    return regex.findall(_TOKEN_PATTERN, text or "")


def tokenize_sentences(text):
    return [
        words
        for sentence in re.split(f"\n|[.!?][{WHITESPACE}]", text or "")
        if (words := tokens(sentence))
    ]


def tokens_with_periods(text):
    """Return each token with the offset of its trailing period, or None if it has none."""
    matches = regex.finditer(_TOKEN_PATTERN, text or "")
    return [
        (match[0], match.end() if text.startswith(".", match.end()) else None)
        for match in matches
    ]


def split_sentences(text, abbreviations):
    """Split the text into ``(sentence_no, start, sentence, token_count)`` rows."""
    text, rows = text or "", []
    abbrev_periods = {
        offset for token, offset in tokens_with_periods(text) if token in abbreviations
    }
    ends = [
        m.end()
        for m in re.finditer(f"\n|[.!?](?=[{WHITESPACE}])", text)
        if m.start() not in abbrev_periods
    ]
    for start, end in zip([0, *ends], [*ends, len(text)]):
        if words := tokens(sentence := text[start:end].lstrip(WHITESPACE)):
            rows.append(
                (
                    len(rows),
                    end - len(sentence),
                    sentence.rstrip(WHITESPACE),
                    len(words),
                )
            )
    return rows


def is_term(word):
    return len(word) > 2 and word.isalpha()


def normalize_token(token):
    return (token[:-2] if token.endswith(("'s", "’s")) else token).lower()


def fit_suffix_lemmatizer(lemma_by_form, longest=7, min_support=2):
    """Return a lemmatizer that applies the most frequent edit rule for a word's longest supported suffix."""

    def get_suffixes(word):
        return [
            word[len(word) - size :]
            for size in range(min(len(word) - 1, longest), -1, -1)
        ]

    rules_by_suffix = {}
    for word, lemma in lemma_by_form.items():
        prefix_len = max(
            size for size in range(len(word) + 1) if lemma.startswith(word[:size])
        )
        for suffix in get_suffixes(word):
            if len(word) - prefix_len <= len(suffix):
                rules_by_suffix.setdefault(suffix, Counter())[
                    len(word) - prefix_len, lemma[prefix_len:]
                ] += 1

    def lemmatize(word):
        for rule_counts in filter(None, map(rules_by_suffix.get, get_suffixes(word))):
            strip_len, replacement = min(
                rule_counts, key=lambda rule: (-rule_counts[rule], rule)
            )
            if rule_counts[strip_len, replacement] >= min_support:
                return word[: len(word) - strip_len] + replacement
        return word

    return lemmatize


def page_blocks(xml):
    return re.findall(r"<page>(?:(?!<page>).)*?</page>", xml or "", re.S)


def parse_page(xml):
    """Parse a page's XML into its fields, or return None if it is malformed."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None

    def get_field(path):
        return (root.findtext(path) or "").strip(WHITESPACE)

    numeric_fields = [get_field("id"), get_field("revision/id"), get_field("ns") or "0"]
    if not all(re.fullmatch("[-+]?[0-9]+", value) for value in numeric_fields):
        return None
    page_id, revision_id, ns = map(int, numeric_fields)
    page = SimpleNamespace(
        page_id=page_id, revision_id=revision_id, title=get_field("title"), ns=ns
    )
    page.has_redirect, page.wikitext, page.xml = (
        root.find("redirect") is not None,
        get_field("revision/text"),
        xml,
    )
    return page


def verdict(page):
    if not page.wikitext:
        return "empty"
    if page.ns != 0:
        return "not_article"
    if page.has_redirect or page.wikitext.encode().lower().startswith(b"#redirect"):
        return "redirect"
    if (
        b"{{disambig" in page.wikitext.encode().lower()
        or "(disambiguation)" in page.title
    ):
        return "disambiguation"
    return "article"


def wikitext_to_plain_text(text):
    def replace_nested(text, opener, closer, replace):
        """Replace nested blocks, innermost first. In an odd-length run of opening brackets, the first is literal."""
        stack, pos = [""], 0
        while pos < len(text):
            pair = text[pos : pos + 2]
            if pair == opener and not (
                pair[0] == pair[1] and len(re.match(r"(.)\1*", text[pos:])[0]) % 2
            ):
                stack.append("")
            elif pair == closer and len(stack) > 1:
                content = stack.pop()
                stack[-1] += replace(content)
            else:
                stack[-1] += text[pos]
                pos -= 1
            pos += 2
        return opener.join(stack)

    def get_link_label(link):
        return (
            ""
            if link.lower().startswith(("file:", "image:", "category:"))
            else link.split("|")[-1]
        )

    text = re.sub(r"(?s)<!--.*?-->", "", text)
    text = re.sub(r"<ref(\s[^<>]*)?/>", "", text)
    text = re.sub(r"(?s)<ref(\s[^<>]*)?>.*?</ref\s*>", "", text)
    text = replace_nested(text, "{{", "}}", lambda _: "")
    text = replace_nested(text, "{|", "|}", lambda _: "")
    text = replace_nested(text, "[[", "]]", get_link_label)
    text = re.sub(r"(?a)\[https?://[^\s\[\]]*\s*([^\[\]]*)\]", r"\1", text)
    for pattern in (r"</?[A-Za-z][^<>]*>", "''+", "==+"):
        text = re.sub(pattern, "", text)
    html_entities = {"lt": "<", "gt": ">", "quot": '"', "amp": "&", "nbsp": " "}
    text = re.sub(
        "&(lt|gt|quot|amp|nbsp);", lambda match: html_entities[match[1]], text
    )
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


def get_latest_revisions(pages):
    return {
        page.page_id: page
        for page in sorted(pages, key=lambda page: (page.revision_id, page.xml))
    }


def articles(pages):
    latest = get_latest_revisions(pages).values()
    return {
        p.page_id: (p.revision_id, p.title, wikitext_to_plain_text(p.wikitext))
        for p in latest
        if verdict(p) == "article"
    }


def redirect_target(page):
    element = ElementTree.fromstring(page.xml).find("redirect[@title]")
    link = re.match(r"(?ais)#redirect\s*\[\[(.*?)]]", page.wikitext)
    raw_target = (
        element.get("title") if element is not None else link[1] if link else ""
    )
    return re.split("[#|]", raw_target)[0].strip(WHITESPACE) or None


def walk(pages):
    """Resolve each redirect chain in ``(page_id, title, verdict, target)`` rows, one hop at a time."""
    pages_by_title = {
        page[1]: page
        for page in sorted(pages, key=lambda page: (page[2] == "article", -page[0]))
    }
    for start in (page for page in pages if page[2] == "redirect"):
        page, seen, outcome = start, set(), "redirect"
        while outcome == "redirect":
            seen.add(page)
            target, page = page[3], pages_by_title.get(page[3])
            outcome = (
                "no_target"
                if not target
                else "missing" if not page else "cycle" if page in seen else page[2]
            )
        yield *start[:2], start[3], outcome, *(
            (page[0], len(seen)) if outcome == "article" else (None, None)
        )


def is_single_line(line):
    return line is not None and "\n" not in line and "\r" not in line


def split_fields(line):
    return re.split(f"[{WHITESPACE}]+", line.rstrip(WHITESPACE))


def is_labelled(line):
    return (
        is_single_line(line)
        and len(split_fields(line)) == 2
        and split_fields(line)[0] in ("1", "2", "3", "5")
    )


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def sample_hash(key):
    return int(md5(f"0:{key}")[:8], 16)


def side(key):
    return "train" if sample_hash(key) / 2**32 < 0.7 else "test"


def longest_match(run, dictionary, longest):
    words, i = [], 0
    while i < len(run):
        words.append(
            next(
                (
                    run[i : i + n]
                    for n in range(longest, 1, -1)
                    if run[i : i + n] in dictionary
                ),
                run[i],
            )
        )
        i += len(words[-1])
    return words


def best_cut(run, dictionary, longest):
    """Find the best segmentation by dynamic programming over suffixes.

    Prefer the fewest words, then the largest product of word lengths, then longer words first.
    """
    best = {len(run): []}
    for i in reversed(range(len(run))):
        candidates = [
            n
            for n in range(1, min(longest, len(run) - i) + 1)
            if n == 1 or run[i : i + n] in dictionary
        ]
        best[i] = max(
            ([n, *best[i + n]] for n in candidates),
            key=lambda lens: (-len(lens), math.prod(lens), lens),
        )
    ends = np.cumsum(best[0])
    return [run[end - n : end] for n, end in zip(best[0], ends)]


def segmenter(entries):
    dictionary = set(filter(None, entries))
    longest = max(map(len, dictionary), default=1)

    def segment(text, strategy=longest_match):
        runs = regex.findall(
            r"(?V1)(\p{Script=Han}+)|([[\p{L}\p{Nd}]--\p{Script=Han}]+)", text or ""
        )
        return [
            word
            for han, other in runs
            for word in (strategy(han, dictionary, longest) if han else [other.lower()])
        ]

    return segment


@cache
def bucket(word):
    """Return the word's hash bucket: the low bits of its 32-bit MurmurHash3 with seed 42."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    data, state = word.encode(), 42
    for i in range(0, len(data), 4):
        state ^= (
            rotate_left(
                int.from_bytes(data[i : i + 4], "little") * 0xCC9E2D51 & mask, 15
            )
            * 0x1B873593
            & mask
        )
        if i + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return (state ^ state >> 16) % NUM_BUCKETS


def idf(num_docs, doc_freq):
    return math.log((num_docs + 1) / (doc_freq + 1))


def top_n(scores, tiebreakers, n=10):
    """Return ``(rank, index)`` for the n highest rounded scores, ordering ties by ascending tiebreaker."""
    return list(
        enumerate(np.lexsort((tiebreakers, -np.round(scores, 6)))[:n].tolist(), start=1)
    )


class Bayes:
    """Multinomial naive Bayes trained on ``(label, {feature: value})`` examples."""

    def __init__(self, examples, width, smoothing=1.0):
        counts = Counter(label for label, _ in examples)
        sums = defaultdict(Counter)
        for label, features in examples:
            sums[label].update(features)
        self.labels = sorted(counts)
        self.prior, self.theta = {}, {}
        for label in self.labels:
            self.prior[label] = math.log(
                (counts[label] + smoothing) / (len(examples) + len(counts) * smoothing)
            )
            total = sum(sums[label].values()) + width * smoothing
            self.theta[label] = {
                f: math.log((w + smoothing) / total)
                for f, w in {**sums[label], -1: 0}.items()
            }

    def log_theta(self, label, feature):
        return self.theta[label].get(feature, self.theta[label][-1])

    def scores(self, features):
        return [
            self.prior[c] + sum(v * self.log_theta(c, f) for f, v in features.items())
            for c in self.labels
        ]

    def predict(self, features):
        scores = self.scores(features)
        return (
            (self.labels[scores.index(max(scores))], max(scores))
            if scores
            else (None, None)
        )

    def table(self):
        return [
            (c, feature, self.prior[c], theta)
            for c in self.labels
            for feature, theta in self.theta[c].items()
        ]


class TfidfMatrix:
    """TF-IDF matrix built from ``{doc_id: terms}``, with its dense truncated SVD."""

    def __init__(self, doc_terms, titles=None, size=20_000):
        self.bags = {
            doc: Counter(terms)
            for doc, terms in sorted(doc_terms.items())
            if len(terms) > 1
        }
        self.docs = list(self.bags)
        self.titles = titles
        self.corpus_count = Counter()
        self.doc_freq = Counter()
        for bag in self.bags.values():
            self.corpus_count.update(bag)
            self.doc_freq.update(bag.keys())
        self.terms = sorted(
            self.corpus_count, key=lambda term: (-self.corpus_count[term], term)
        )[:size]
        self.term_id = {term: index for index, term in enumerate(self.terms)}
        self.idf = [idf(len(self.docs), self.doc_freq[term]) for term in self.terms]

    def weigh(self, term_counts):
        """Return TF-IDF weights as ``{term_id: weight}``, sorted by term id."""
        ids = sorted(self.term_id[term] for term in term_counts if term in self.term_id)
        return {
            term_id: term_counts[self.terms[term_id]] * self.idf[term_id]
            for term_id in ids
        }

    def query(self, terms):
        return self.weigh(dict.fromkeys(terms or [], 1))

    def dense(self, sparse_rows):
        matrix = np.zeros((len(sparse_rows), len(self.terms)))
        for row, weights in zip(matrix, sparse_rows):
            row[list(weights)] = list(weights.values())
        return matrix

    def embed(self, weights):
        return np.array(list(weights.values())) @ self.v[list(weights)]

    @cached_property
    def rows(self):
        return {doc: self.weigh(bag) for doc, bag in self.bags.items()}

    @cached_property
    def a(self):
        return self.dense(self.rows.values())

    @cached_property
    def _factors(self):
        if not self.a.any():
            return np.zeros(0), np.zeros((len(self.terms), 0))
        top_eigenvectors = np.linalg.eigh(self.a @ self.a.T)[1][:, -150:]
        _, sigmas, vt = np.linalg.svd(top_eigenvectors.T @ self.a, full_matrices=False)
        rank = min(100, np.count_nonzero(sigmas > 1e-6 * sigmas[0]))
        return (
            sigmas[:rank],
            np.array(
                [v * np.sign(v[np.abs(v).round(10).argmax()]) for v in vt[:rank]]
            ).T,
        )

    @property
    def sigmas(self):
        return self._factors[0]

    @property
    def v(self):
        return self._factors[1]

    @cached_property
    def us(self):
        return self.a @ self.v

    @cached_property
    def term_units(self):
        return _normalize_embeddings(range(len(self.terms)), self.v * self.sigmas)

    @cached_property
    def doc_units(self):
        return _normalize_embeddings(self.docs, self.us)

    def best_terms(self, scores, ids=None):
        ids = list(range(len(self.terms))) if ids is None else ids
        return [
            (rank, ids[i], self.terms[ids[i]], scores[i])
            for rank, i in top_n(scores, ids)
        ]

    def best_docs(self, scores, ids=None):
        ids = self.docs if ids is None else ids
        return [
            (rank, ids[i], self.titles[ids[i]], scores[i])
            for rank, i in top_n(scores, ~np.array(ids, int))
        ]

    def answer(self, kind, phrase, terms):
        """Return the results of one search request as ``{source_id: [(rank, id, name, score)]}``."""
        if kind == "similar_terms" and self.term_id.get(phrase) in self.term_units[0]:
            ids, vectors = self.term_units
            return {
                -1: self.best_terms(
                    vectors @ vectors[ids.index(self.term_id[phrase])], ids
                )
            }
        if kind == "docs_for_term" and phrase in self.term_id:
            return {-1: self.best_docs(self.us @ self.v[self.term_id[phrase]])}
        if kind == "docs_for_query" and self.query(terms):
            return {-1: self.best_docs(self.us @ self.embed(self.query(terms)))}
        if kind == "similar_docs" and phrase is not None:
            ids, vectors = self.doc_units
            return {
                doc: self.best_docs(vectors @ u, ids)
                for doc, u in zip(ids, vectors)
                if self.titles[doc] == phrase
            }
        return {}

    def keyword_hits(self, terms):
        """Return the top keyword search results as ``(rank, doc_id, matched, score)`` rows."""
        query = self.query(terms)
        products = {
            doc: [w * row[t] for t, w in query.items() if t in row]
            for doc, row in self.rows.items()
        }
        ids = [doc for doc, term_scores in products.items() if term_scores]
        top_docs = self.best_docs(np.array([sum(products[doc]) for doc in ids]), ids)
        return [
            (rank, doc, len(products[doc]), score) for rank, doc, _, score in top_docs
        ]


def _normalize_embeddings(ids, embeddings):
    norms = np.linalg.norm(embeddings, axis=1)
    is_nonzero = norms >= 1e-6
    return [i for i, keep in zip(ids, is_nonzero) if keep], embeddings[
        is_nonzero
    ] / norms[is_nonzero, None]


class ExpectedResults:
    """Expected intermediate results, computed lazily from a folder of tables."""

    def __init__(self, folder):
        self.table = cache(
            lambda name: [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]
        )

    def distinct(self, table_name, key, *kinds):
        rows = {getattr(row, key): row for row in self.table(table_name)}.values()
        return [row for row in rows if not kinds or row.kind in kinds]

    @cached_property
    def lemma_of(self):
        candidates = [row for row in self.table("lemma_forms") if row.lemma is not None]
        candidates.sort(
            key=lambda row: (row.freq is None, -(row.freq or 0), row.lemma),
            reverse=True,
        )
        return {row.form: row.lemma for row in candidates}

    @cached_property
    def stop_words(self):
        return {row.word for row in self.table("stop_words")}

    def lemmas(self, text):
        stems = [
            token[:-2] if token.endswith(("'s", "’s")) else token
            for token in tokens(text)
        ]
        return [self.lemma_of.get(stem.lower(), stem) for stem in stems]

    def terms(self, text):
        return [
            lemma.lower()
            for lemma in self.lemmas(text)
            if is_term(lemma) and lemma not in self.stop_words
        ]

    @cached_property
    def abbreviations(self):
        """Abbreviations detected in the corpus, as ``{word: (occurrences, dotted, score)}``."""
        pairs = [
            token
            for doc in self.table("corpus_docs")
            for token in tokens_with_periods(doc.text)
        ]
        counts = Counter(word for word, _ in pairs)
        period_counts = Counter(word for word, offset in pairs if offset)
        detected = {}
        p = period_counts.total() / max(len(pairs), 1)
        for word, n in counts.items() if 0 < p < 1 else ():
            d = period_counts[word]
            score = (
                2
                * (d * math.log(0.99 / p) + (n - d) * math.log(0.01 / (1 - p)))
                * math.exp(-len(word))
            )
            if word.isalpha() and round(score, 6) >= 0.3:
                detected[word] = n, d, score
        return detected

    @cached_property
    def doc_terms(self):
        return {doc.doc_id: self.terms(doc.text) for doc in self.table("corpus_docs")}

    @cached_property
    def corpus(self):
        return TfidfMatrix(
            self.doc_terms, {doc.doc_id: doc.title for doc in self.table("corpus_docs")}
        )

    @cached_property
    def topics(self):
        rows = [row for row in self.table("doc_topics") if row.topic is not None]
        rows.sort(
            key=lambda r: (
                -r.labelled_at.timestamp() if r.labelled_at else math.inf,
                r.topic,
            ),
            reverse=True,
        )
        return {row.doc_id: row.topic for row in rows}

    def topic_side(self, doc_id):
        return side(doc_id) if doc_id in self.topics else "unlabelled"

    @cached_property
    def blocks(self):
        """``(dump_file, page_xml, page)`` rows, where ``page`` is None if the block is corrupt."""
        chunks = self.table("wiki_dump")
        return [
            (chunk.dump_file, xml, parse_page(xml))
            for chunk in chunks
            for xml in page_blocks(chunk.chunk_xml)
        ]

    @cached_property
    def pages(self):
        return [page for _, _, page in self.blocks if page]

    @cached_property
    def edits(self):
        """Edits that parse successfully, as ``{edit_id: page}``."""
        return {
            edit.edit_id: page
            for edit in self.table("page_edits")
            if (page := parse_page(edit.page_xml))
        }

    @cached_property
    def articles(self):
        return articles(self.pages)

    @cached_property
    def edited_articles(self):
        return articles([*self.pages, *self.edits.values()])

    def article_matrix(self, articles_by_id):
        titles = {doc: title for doc, (_, title, _) in articles_by_id.items()}
        return TfidfMatrix(
            {doc: self.terms(text) for doc, (_, _, text) in articles_by_id.items()},
            titles,
        )

    @cached_property
    def wiki(self):
        return self.article_matrix(self.articles)

    @cached_property
    def segment(self):
        return segmenter(row.word for row in self.table("han_words"))

    @cached_property
    def lines(self):
        return Counter(
            row.line for row in self.table("review_lines") if is_single_line(row.line)
        )

    @cached_property
    def film_lines(self):
        pairs = {(row.film_id, row.line) for row in self.table("review_lines")}
        return [
            (film, *split_fields(line))
            for film, line in pairs
            if film is not None and is_labelled(line)
        ]

    @cached_property
    def reviews(self):
        reviews = []
        for line in filter(is_labelled, self.lines):
            (rating, text), key = split_fields(line), md5(line)
            review = SimpleNamespace(
                id=key,
                rating=int(rating),
                text=text,
                side=side(key),
                words=self.segment(text),
            )
            review.polarity = "positive" if rating == "5" else "negative"
            review.counts = Counter(map(bucket, review.words))
            reviews.append(review)
        return reviews

    @cached_property
    def bucket_freq(self):
        return Counter(
            bucket_id for review in self.reviews for bucket_id in review.counts
        )

    def weights(self, counts):
        return {
            bucket_id: tf * idf(len(self.reviews), self.bucket_freq[bucket_id])
            for bucket_id, tf in counts.items()
        }

    def on_side(self, split):
        return [review for review in self.reviews if review.side == split]

    def bayes(self, reviews, label="rating", smoothing=1.0):
        return Bayes(
            [
                (getattr(review, label), self.weights(review.counts))
                for review in reviews
            ],
            NUM_BUCKETS,
            smoothing,
        )

    @cached_property
    def rating_model(self):
        return self.bayes(self.on_side("train"))

    @cached_property
    def holdout(self):
        """Predictions for the test split, as ``(review_id, rating, predicted, score)`` rows."""
        return [
            (r.id, r.rating, *self.rating_model.predict(self.weights(r.counts)))
            for r in self.on_side("test")
        ]

    @cached_property
    def posts(self):
        posts = self.distinct("unrated_reviews", "post_id")
        for post in posts:
            post.counts = Counter(map(bucket, self.segment(post.text)))
            post.predicted, post.score = self.rating_model.predict(post.counts)
        return posts


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
