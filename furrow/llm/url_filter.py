"""Classify URLs as allowed or blocked using rules, falling back to a model of host and path tokens.

Host names concatenate words, as in `cheappills.example`. They are segmented by Viterbi search under a
unigram model, and a multinomial naive Bayes model scores the resulting words along with those of the path.
The lexicon and the model are tables of any size, and each distinct name, host and path is processed once.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import join_salted, checkpoint_and_compact
from furrow.operators.joins import join_lookup

MAX_WORD_LETTERS = 24

_LETTERS = r"\p{L}+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), 0)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, host, path, and the longest matching `rule` and its `verdict` (null if none matches).

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path from there
    to '?' or '#'. Both are empty for a null URL or one without '://'. Ties go to the rule listed first.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select("page_id", lower_host.alias("host"), path.alias("path"))
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    return urls.withColumn("fitting", longest_match).select(
        "page_id", "host", "path", "fitting.*"
    )


def build_page_lexicon(pages: DataFrame) -> DataFrame:
    """Return each lowercased `word` in the visible text of `html` with its `count` across all pages."""
    words = pages.select(
        F.explode(_extract_words(F.regexp_replace("html", _MARKUP, " "))).alias("word")
    )
    return words.groupBy("word").count()


def segment_words(name: str, counts: Mapping[str, int], total_count: int) -> list[str]:
    """Return the segmentation of `name` that maximizes the product of word probabilities.

    An out-of-vocabulary word gets a count of one, penalized by a factor of ten per letter.
    """
    log_total = math.log10(total_count + 2)
    scores, backpointers = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max(
            (
                scores[start]
                + (
                    math.log10(count)
                    if (count := counts.get(name[start:end]))
                    else start - end
                ),
                start,
            )
            for start in range(max(end - MAX_WORD_LETTERS, 0), end)
        )
        scores.append(score - log_total)
        backpointers.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_hosts(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `host` into `words`. Non-letters act as delimiters and are dropped.

    `lexicon` has `word` and `count` columns. Each name is joined only to the entries that are its substrings.
    """
    total_count = lexicon.agg(F.sum("count")).first()[0] or 0

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["counts"].to_pylist())
            words = [
                segment_words(name, dict(counts or ()), total_count)
                for name, counts in rows
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    hosts = urls.select("host").distinct()
    letter_runs = F.posexplode_outer(_extract_words(F.col("host"))).alias(
        "position", "name"
    )
    host_parts = checkpoint_and_compact(hosts.select("host", letter_runs))
    names = (
        host_parts.select("name")
        .dropna()
        .distinct()
        .withColumn("name_id", F.xxhash64("name"))
    )
    windows = F.regexp_extract_all(
        "name", F.lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LETTERS}}}))"), 1
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("tail")), lambda length: F.left("tail", length)
    )
    ngrams = names.select("name_id", F.explode(windows).alias("tail")).select(
        "name_id", F.explode(prefixes).alias("word")
    )
    counts_map = F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias(
        "counts"
    )
    counts_by_name = (
        join_salted(ngrams, lexicon, ["word"]).groupBy("name_id").agg(counts_map)
    )
    segmentations = names.join(counts_by_name, "name_id", "left").mapInArrow(
        segment_batches, "name string, words array<string>"
    )

    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct("position", F.coalesce("words", F.array()).alias("words"))
        )
    )
    segmented_parts = join_lookup(
        host_parts, checkpoint_and_compact(segmentations), ["name"], "left"
    )
    return segmented_parts.groupBy("host").agg(
        F.flatten(sorted_parts["words"]).alias("words")
    )


def _prefix_tokens(url_part: str, words: Column) -> Column:
    """Prefix each word with its URL part so that host and path tokens stay distinct."""
    return F.transform(words, lambda word: F.concat(F.lit(f"{url_part}:"), word))


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model of the log-odds of blocking: a `prior` and a table of `weight` per `token`."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, hosts: DataFrame, smoothing: float = 1.0
    ) -> UrlModel:
        """Fit on rows with a non-null host, path and verdict. `hosts` is their `segment_hosts` output."""
        examples = examples.select(
            "host", "path", (F.col("verdict") == "block").alias("is_blocked")
        ).dropna()
        class_counts = F.count_if("is_blocked").alias("blocked"), F.count_if(
            ~F.col("is_blocked")
        ).alias("allowed")
        tokens = F.concat(
            _prefix_tokens("host", F.col("words")),
            _prefix_tokens("path", _extract_words(F.col("path"))),
        )
        occurrences = join_lookup(examples, hosts, ["host"]).select(
            "is_blocked", F.explode(tokens).alias("token")
        )
        counts = checkpoint_and_compact(occurrences.groupBy("token").agg(*class_counts))
        totals = counts.agg(
            *(
                F.sum(F.col(name) + smoothing).alias(name)
                for name in ("blocked", "allowed")
            )
        ).first()
        log_p_blocked, log_p_allowed = (
            F.log((F.col(name) + smoothing) / (totals[name] or 1))
            for name in ("blocked", "allowed")
        )
        url_counts = examples.agg(*class_counts).first()
        prior = math.log(
            (url_counts["blocked"] + smoothing) / (url_counts["allowed"] + smoothing)
        )
        # Use decimal weights so that sums do not depend on aggregation order.
        return cls(
            prior,
            counts.select(
                "token",
                (log_p_blocked - log_p_allowed).cast("decimal(18,12)").alias("weight"),
            ),
        )

    def score(self, urls: DataFrame, hosts: DataFrame) -> DataFrame:
        """Add `host_words` and `block_log_odds` to rows with a host and a path. Unknown tokens have zero weight."""
        paths = (
            urls.select("path")
            .distinct()
            .withColumn("words", _extract_words(F.col("path")))
        )
        host_scores = hosts.withColumnRenamed("words", "host_words").join(
            self._evidence(hosts, "host"), "host", "left"
        )
        urls = join_lookup(urls, checkpoint_and_compact(host_scores), ["host"], "left")
        urls = join_lookup(
            urls,
            checkpoint_and_compact(self._evidence(paths, "path")),
            ["path"],
            "left",
        )
        evidence = F.zeroifnull("host_evidence") + F.zeroifnull("path_evidence")
        return urls.withColumn("block_log_odds", evidence + self.prior).drop(
            "host_evidence", "path_evidence"
        )

    def _evidence(self, df: DataFrame, url_part: str) -> DataFrame:
        tokens = df.select(
            url_part, F.explode(_prefix_tokens(url_part, F.col("words"))).alias("token")
        )
        weighted_tokens = join_lookup(tokens, self.weights, ["token"])
        return weighted_tokens.groupBy(url_part).agg(
            F.sum("weight").cast("double").alias(f"{url_part}_evidence")
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], lexicon: DataFrame | None = None
) -> DataFrame:
    """Classify each URL, returning page_id, host, path, rule, verdict, host_words and block_log_odds.

    The model is trained on URLs that match a rule and classifies the rest. Even odds, such as when no URL
    matches any rule, result in 'allow'. If `lexicon` is omitted, it is built from the pages' HTML.
    """
    urls = apply_rules(pages, rules)
    hosts = checkpoint_and_compact(
        segment_hosts(
            urls,
            (
                checkpoint_and_compact(build_page_lexicon(pages))
                if lexicon is None
                else lexicon
            ),
        )
    )
    scored = UrlModel.fit(urls, hosts).score(urls, hosts)
    verdict = F.coalesce(
        "verdict", F.when(F.col("block_log_odds") > 0, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "host_words",
        "block_log_odds",
    )
