"""Topic modelling with latent Dirichlet allocation (LDA).

Each expectation-maximisation iteration is a full pass over the corpus. The term-topic weight matrix
must fit in memory; it scales with the vocabulary size rather than the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.learning.allocation import learn_allocation
from lexwake.operators.corpus.documents import collect_term_sets
from lexwake.operators.corpus.jaccard import get_min_stem_per_term
from lexwake.scaling.frames import create_empty_dataframe, repartition_by_keys
from lexwake.scaling.scratch import materialize_and_measure
from lexwake.sources.sinks import write_table

_MAX_VOCAB_SIZE = 2**31 - 1
_RESULT_SCHEMA = (
    "doc_id string, topic_id int, mixture array<double>, leading_stems array<string>"
)


def train(
    documents: DataFrame, n_topics: int, iterations: int, seed: int
) -> PipelineModel:
    """Fit a vocabulary and LDA model on ``(doc_id, terms)``. Each term counts once, unweighted."""
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features")
    vectorizer_model = vectorizer.setVocabSize(_MAX_VOCAB_SIZE).fit(documents)
    # Equally frequent terms are indexed arbitrarily, so assign initial weights in lexical order.
    ranks = np.argsort(np.argsort(np.array(vectorizer_model.vocabulary, object)))
    # Near-uniform initialisation lets the data, rather than random noise, separate the topics.
    weights = np.random.default_rng(seed % 2**64).uniform(
        10, 11, (len(ranks), n_topics)
    )[ranks]
    lda_model = learn_allocation(
        vectorizer_model.transform(documents), weights, iterations
    )
    return PipelineModel([vectorizer_model, lda_model])


def describe_topics(
    model: PipelineModel, term_stems: DataFrame, n_stems: int = 10
) -> DataFrame:
    """Return ``(topic_id, leading_stems)``, falling back to the id for a term without a stem.

    Terms rank highest when they are both likely in the topic and more likely there than in other
    topics, which down-weights words common to all topics.
    """
    vectorizer_model, lda_model = model.stages
    weights = lda_model.topicsMatrix().toArray()
    likelihood = weights / weights.sum(axis=0)
    distinctiveness = likelihood * np.log(
        likelihood / likelihood.mean(axis=1, keepdims=True)
    )
    vocabulary = vectorizer_model.vocabulary
    ranked_terms = [
        {"topic_id": topic_id, "rank": rank, "term_id": vocabulary[index]}
        for topic_id, scores in enumerate(distinctiveness.T)
        for rank, index in enumerate(np.argsort(-scores)[:n_stems])
    ]
    top_terms = term_stems.sparkSession.createDataFrame(
        pa.Table.from_pylist(ranked_terms), "topic_id int, rank int, term_id string"
    )
    ranked_stem = F.struct("rank", F.coalesce("stem", "term_id").alias("stem"))
    return (
        top_terms.join(get_min_stem_per_term(term_stems), "term_id", "left")
        .groupBy("topic_id")
        .agg(F.sort_array(F.collect_list(ranked_stem))["stem"].alias("leading_stems"))
    )


def infer_topic_mixtures(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, topic_id, mixture)``: the dominant topic and topic weights summing to 1."""
    dominant_topic = (F.array_position("mixture", F.array_max("mixture")) - 1).cast(
        "int"
    )
    return model.transform(documents).select(
        "doc_id", dominant_topic.alias("topic_id"), "mixture"
    )


def model_topics(
    doc_terms: DataFrame,
    term_stems: DataFrame,
    output_path: str,
    n_topics: int = 20,
    iterations: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Train a model and return the :func:`infer_topic_mixtures` rows plus one row per topic.

    Topic rows have ``leading_stems`` and a null ``doc_id``. The model and the topic descriptions
    are also saved to ``model`` and ``topics`` under ``output_path``.
    """
    # Inference is expensive per byte, so repartition across all tasks even for a small corpus.
    documents, n_docs = materialize_and_measure(
        repartition_by_keys(collect_term_sets(doc_terms), "doc_id"), F.count("*")
    )
    if n_docs == 0:
        return create_empty_dataframe(documents.sparkSession, _RESULT_SCHEMA)
    train(documents, n_topics, iterations, seed).save(f"{output_path}/model")
    model = PipelineModel.load(f"{output_path}/model")
    topics = write_table(describe_topics(model, term_stems), f"{output_path}/topics")
    return infer_topic_mixtures(model, documents).unionByName(
        topics, allowMissingColumns=True
    )
