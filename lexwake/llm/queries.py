"""Run the operators with their production parameters over a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)`` and
``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.llm import (
    bpe,
    kneser_ney,
    line_dedup,
    max_score,
    mixing,
    near_dedup,
    quality,
    suffix_dedup,
    token_files,
    vp_tree,
)
from lexwake.llm.documents import text_or_empty
from lexwake.llm.shingles import MinHash
from lexwake.scaling.scratch import make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_trusted_model(
    docs: DataFrame, labels: DataFrame
) -> tuple[kneser_ney.LanguageModel, DataFrame]:
    """Train on documents labelled good and not toxic; return the model and the held-out set."""
    training, held_out = quality.split_trusted(
        quality.select_trusted_documents(docs, labels)
    )
    return kneser_ney.train(training), held_out


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    weights = mixing.cyclic_weights(docs, (3, 1, 2))
    return mixing.plan_mix(docs, weights, budget_share=1.5, max_epochs=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = make_scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), END_OF_DOCUMENT)
    return token_files.read_checksums(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a cleaned-text digest."""
    cleaned = suffix_dedup.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantized inner product."""
    vectors = max_score.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return max_score.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


EXACT_TOP_K_SQL = """
WITH entries AS (
  SELECT vec_id, generate_subscripts(embedding, 1) AS term,
         floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, r.vec_id, sum(q.weight * r.weight)::BIGINT AS score
  FROM entries q JOIN entries r USING (term)
  WHERE q.vec_id % 20 = 0 AND q.vec_id <> r.vec_id
  GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 80% Jaccard threshold on two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_dedup.find_near_duplicate_groups(docs, MinHash(shingle_words=2))
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_representative)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return 5 approximate nearest neighbours by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vp_tree.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model, held_out = train_trusted_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, held_out).drop("text_hash")


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_template_lines(docs, count="n_dropped")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to the mix, with its source's size and target."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"))
    n_sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    exploded_plan = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words
    )
