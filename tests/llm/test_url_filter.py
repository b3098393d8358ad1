from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from furrow.llm.queries import URL_RULES
from furrow.llm.url_filter import UrlRule, classify_urls, segment_words
from tests.llm.corpora import to_multiset, read_rows

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://",
    "http://com/",
    "http://a.com",
    "http://a.com:80/",
    "http://xcom/",
    "HTTP://WWW.Example.COM/en/x?y=/z#w",
    "http://a.www.example.com/en/",
    "http://wwww.example.com/en/",
    "http://example.com/EN/",
    "http://É.net/fr/\nmore",
    "http://a.net?x=/es/",
    "http://a.net#/es/",
    "x?u=http://a.net/es/http://b.com/",
    "http://10.0.0.1/",
    f"http://{'ab' * 2000}.org/{'c/' * 2000}",
]


def create_pages_df(spark, rows):
    schema = "page_id long, url string, html string, host string, rule string"
    return spark.createDataFrame([(*row, "", "") for row in rows], schema)


def parse_url_and_match_rule(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    matching_rules = [
        r
        for r in URL_RULES
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    return (
        host,
        path,
        max((rule.host + rule.path for rule in matching_rules), key=len, default=None),
    )


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", ["odd", "typical", "empty"])
def test_rules_and_naive_bayes_match_reference_implementation(spark, typical, name):
    edge_case_pages = [
        (n // 2 or None, url, None if n % 2 else "<p>ab <script>com")
        for n, url in enumerate(2 * EDGE_CASE_URLS)
    ]
    pages = {
        "odd": edge_case_pages,
        "typical": read_rows(typical, "pages", "page_id", "url", "html"),
        "empty": [],
    }[name]
    rows = classify_urls(create_pages_df(spark, pages), URL_RULES).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (page_id, *parse_url_and_match_rule(url)) for page_id, url, _ in pages
    )

    def tokenize(row):
        return [(0, word) for word in row.host_words] + [
            (1, word) for word in re.findall("[a-z]+", row.path.lower())
        ]

    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    rows_by_class = [
        [row for row in rows if verdicts.get(row.rule) == verdict]
        for verdict in ("block", "allow")
    ]
    token_counts = [
        Counter(token for row in class_rows for token in tokenize(row))
        for class_rows in rows_by_class
    ]
    vocabulary = token_counts[0].keys() | token_counts[1].keys()
    for row in rows:
        assert "".join(row.host_words) == "".join(filter(str.isalpha, row.host.lower()))
        block_score, allow_score = (
            math.log(len(class_rows) + 1)
            + sum(
                math.log((counts[token] + 1) / (counts.total() + len(vocabulary)))
                for token in tokenize(row)
                if token in vocabulary
            )
            for class_rows, counts in zip(rows_by_class, token_counts)
        )
        assert row.block_log_odds == pytest.approx(block_score - allow_score, abs=1e-6)
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_log_odds > 0 else "allow"
        )


def test_classifies_unseen_hostnames_by_segmented_words(spark, as_if_huge):
    spam_words = ["casino", "pills", "cheap", "bets", "jackpot"]
    benign_words = ["garden", "library", "school", "river", "museum"]
    rng, pages = random.Random(0), []
    for n in range(300):
        domain = "".join(
            rng.sample(spam_words if n % 2 else benign_words, 2 if n < 200 else 3)
        )
        tld = "test" if n >= 200 else "invalid" if n % 2 else "example"
        pages.append(
            (
                n,
                f"https://{domain}.{tld}/page",
                f"<p>{' '.join(spam_words + benign_words)}</p>",
            )
        )
    rules = [UrlRule("block", "invalid", "/"), UrlRule("allow", "example", "/")]
    unmatched_rows = (
        classify_urls(create_pages_df(spark, pages), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 100
    assert all(
        len(row.host_words) == 4 and (row.verdict == "block") == (row.page_id % 2)
        for row in unmatched_rows
    )


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(0)
    word_counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 500)
        for _ in range(12)
    }

    def likelihood(words):
        return math.prod(
            word_counts.get(word, 10 ** -len(word)) / 2002 for word in words
        )

    for _ in range(30):
        domain = "".join(rng.choices("aabbc", k=9))
        segmentations = (
            split_points
            for num_splits in range(9)
            for split_points in combinations(range(1, 9), num_splits)
        )
        max_likelihood = max(
            likelihood([domain[a:b] for a, b in pairwise((0, *split_points, 9))])
            for split_points in segmentations
        )
        assert likelihood(segment_words(domain, word_counts, 2000)) == pytest.approx(
            max_likelihood, rel=1e-9, abs=0
        )
