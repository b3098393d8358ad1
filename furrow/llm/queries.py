"""Ready-to-run jobs that apply the corpus operators to a directory of Parquet tables with standard settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.bpe import BpeTokenizer
from furrow.llm.exact_dedup import DigestIndex
from furrow.llm.frames import settle, checkpoint_and_compact
from furrow.llm.kernels.compression import ToxicityModel
from furrow.llm.language_model import ContextTreeModel, UnigramModel, score_texts
from furrow.llm.neighbours import find_nearest_neighbours
from furrow.llm.packing import pack_documents
from furrow.llm.quality import QualityModel, extract_text_features
from furrow.llm.simhash_dedup import find_near_duplicate_groups, with_components
from furrow.llm.substring_dedup import build_passage_report
from furrow.llm.toxicity import fit_toxicity, score_toxicity
from furrow.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# DuckDB reference query for `exact_copy_groups`.
EXACT_COPY_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal_texts AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of its doc_id. Null ids belong to no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(fold)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one of five folds."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed passages."""
    return build_passage_report(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the one with the largest id as kept."""
    return DigestIndex.of(read_table(spark, data_dir, "documents")).copy_groups()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to a model trained from those rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the context tree model and the unigram baseline.

    One of seven folds is held out from training.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    training = documents.filter(~held_out)
    scores = score_texts(
        documents, ContextTreeModel.fit(training), UnigramModel.fit(training)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality, training on texts labelled good as positives and all texts as unlabelled.

    One of five label folds is held out from training.
    """
    features = settle(extract_text_features(read_table(spark, data_dir, "documents")))
    positive_labels = _read_training_labels(spark, data_dir).filter(
        F.col("quality") == 1
    )
    model = QualityModel.fit(
        checkpoint_and_compact(features.join(positive_labels, "doc_id", "left_semi")),
        features,
    )
    return _select_predictions(model.score(features), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity. One of five label folds is held out from training."""
    return _select_predictions(
        score_toxicity(
            read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
        ),
        0.5,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 words in which no two pieces share a source or SimHash component."""
    documents = with_components(
        read_table(spark, data_dir, "documents"),
        "component",
        shingle_words=4,
        max_distance=4,
    )
    return pack_documents(documents, cluster="component")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each text's BPE token count, with SHA-256 digests of its token ids and decoded text.

    The default vocabulary is `word_bpe_49k.json` in the directory set by the TOKENIZER_DIR environment variable.
    """
    tokenizer = BpeTokenizer(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return tokenizer.encode(
        read_table(spark, data_dir, "documents"), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), count=10
    )
