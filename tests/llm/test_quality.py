"""Test Kneser-Ney perplexity against a reference model and the quality filter on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexwake.llm import kneser_ney, perplexity, quality
from lexwake.llm.batches import hash_words
from lexwake.llm.perplexity import WeightTable, compute_perplexities
from lexwake.llm.queries import quality_verdicts, read_table, train_trusted_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    split,
    collect_sorted_tuples,
)


def generate_pareto_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.45))}" for _ in range(n_words))


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.known = {word for text in texts for word in split(text)}
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(estimated if min(estimated) > 0 else [0.5, 1, 1.5]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = split(text)
        padded = ["<s>"] * (self.order - 1) + words + ["</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        probabilities = list(map(self.probability, self.grams(text)))
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.mark.parametrize(("order", "broadcast_grams"), [(2, 1000), (3, 20)])
def test_perplexity_matches_reference(spark, order, broadcast_grams):
    trusted = [generate_pareto_text(n, 60) for n in range(80)] + [
        None,
        "",
        generate_pareto_text(0, 60),
    ]
    reference = ReferenceNgramModel(trusted, order)
    vocabulary = [*reference.known, "<unseen>", "</s>"]
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = kneser_ney.train(create_documents_df(spark, assign_doc_ids(trusted)), order)
    rows = assign_doc_ids(
        EDGE_CASE_TEXTS
        + [generate_pareto_text(n, 40) for n in range(70, 100)]
        + [generate_pareto_text(100, 3000)]
    )
    rows += [rows[10], (None, "w1 w2")]
    scores = compute_perplexities(
        create_documents_df(spark, rows), model, broadcast_grams, 500
    ).collect()
    assert len(scores) == len(rows) - 1
    assert {x.doc_id: x.n_words for x in scores} == {
        i: len(split(text)) for i, text in rows
    }
    expected = {
        doc_id: reference.perplexity(text) for doc_id, text in rows if split(text)
    }
    actual = {x.doc_id: x.perplexity for x in scores if x.perplexity is not None}
    assert actual == pytest.approx(expected, rel=1e-5)


def test_large_vocabulary_is_not_truncated(spark, configured):
    n_words = 300_000
    texts = [
        " ".join(f"w{n}" for n in range(start, n_words, 100)) for start in range(100)
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = kneser_ney.train(create_documents_df(spark, assign_doc_ids(texts)))
    n_unigrams = n_words + 2
    n_bigrams = n_words + len(texts)
    assert (
        model.size
        == model.weights.select("gram").distinct().count()
        == n_unigrams + n_bigrams
    )


def test_frequent_unseen_ngrams_are_not_sent_to_shards(spark, monkeypatch):
    original_join = perplexity._join_in_shards
    n_sent = []

    def join_spy(lookup_requests, n_shards):
        n_sent.append(
            lookup_requests.select(F.inline("docs")).agg(F.sum("n_grams")).first()[0]
        )
        return original_join(lookup_requests, n_shards)

    monkeypatch.setattr(perplexity, "_join_in_shards", join_spy)
    trusted = [generate_pareto_text(n, 60) for n in range(80)]
    spam_text = 20 * "buy now " + generate_pareto_text(3, 20)
    model = kneser_ney.train(create_documents_df(spark, assign_doc_ids(trusted)))
    scores = compute_perplexities(
        create_documents_df(spark, assign_doc_ids(1000 * [spam_text])), model, waves=1
    )
    assert n_sent == [1000]
    expected = ReferenceNgramModel(trusted, 2).perplexity(spam_text)
    assert [x.perplexity for x in scores.collect()] == pytest.approx(
        1000 * [expected], rel=1e-5
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x00\x08\x0e\x1f \t\ré").map(lambda text: text.replace("b", 7 * "a"))
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, n_words = hash_words(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in split(text)]
    assert n_words.tolist() == [len(split(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_ngram_weights_are_summed_on_hash_collision():
    weights, is_unknown = WeightTable(np.array([7, 3, 7]), np.array([1, 2, 4])).find(
        [7, 3, 9]
    )
    assert weights.tolist() == [5, 2, 0] and is_unknown.tolist() == [False, False, True]


def test_each_language_has_its_own_threshold(spark):
    model = kneser_ney.train(
        create_documents_df(spark, assign_doc_ids(5 * ["a b c d e f g h"]))
    )
    texts_by_perplexity = [
        " ".join("abcdefgh"[:n]) + " ?" * (8 - n) for n in range(8, 0, -1)
    ]
    rows = [(i, text, "en") for i, text in assign_doc_ids(texts_by_perplexity[:4])]
    rows += [
        (i, text, None)
        for i, text in assign_doc_ids([*texts_by_perplexity[4:], None, " "], 10)
    ]
    rows += 4 * [(None, "a tie", "de")]
    docs = create_documents_df(spark, rows, "lang string")
    filtered = quality.filter_quality(
        docs, model, docs, keep_quantile=0.75, fence_steps=0
    )
    assert filtered.columns == docs.columns
    assert Counter(x.doc_id for x in filtered.collect()) == Counter(
        [0, 1, 2, 10, 11, 12] + 4 * [None]
    )


def test_rejects_only_outliers_in_mostly_clean_language(spark):
    model = kneser_ney.train(
        create_documents_df(
            spark, assign_doc_ids(generate_pareto_text(n, 200) for n in range(50))
        )
    )
    clean = assign_doc_ids(generate_pareto_text(n, 300) for n in range(100, 600))
    low_quality = assign_doc_ids((generate_random_text(n, 50) for n in range(2)), 1000)
    docs = create_documents_df(
        spark, [(*row, "en") for row in clean + low_quality], "lang string"
    )
    held_out = [(n, generate_pareto_text(n, 300), "en") for n in range(600, 900)]
    scored = quality.score_quality(
        docs, model, create_documents_df(spark, held_out, "lang string")
    )
    rejected_ids = {x.doc_id for x in scored.filter("NOT kept").collect()}
    assert {1000, 1001} <= rejected_ids and len(rejected_ids) - len(
        low_quality
    ) <= 0.02 * len(clean)


@pytest.mark.parametrize(
    "seeds", [range(129), [*range(10), *155 * [10]]], ids=["varied", "copies"]
)
def test_rejects_all_low_quality_docs_at_one_third_contamination(
    spark, tmp_path, seeds
):
    clean = assign_doc_ids(generate_pareto_text(n, 300) for n in range(300))
    # The low-quality documents are synthetic.
    low_quality = assign_doc_ids(
        (generate_random_text(seed, 50) for seed in seeds), 1000
    )
    docs = create_documents_df(
        spark, [(*row, "en") for row in clean + low_quality], "lang string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(200).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept_ids = {
        x.doc_id
        for x in quality_verdicts(spark, str(tmp_path)).filter("kept").collect()
    }
    assert max(kept_ids) < 1000 and len(kept_ids) >= 0.98 * len(clean)


def test_thresholds_with_duplicate_few_or_no_held_out_texts(spark):
    model = kneser_ney.train(
        create_documents_df(
            spark, assign_doc_ids(generate_pareto_text(n, 200) for n in range(50))
        )
    )
    texts = [generate_pareto_text(n, 100) for n in range(100, 140)]
    by_language = {"en": texts, "de": texts + 60 * texts[:1], "fr": texts[:1]}
    rows = [
        (*row, lang)
        for lang, lang_texts in by_language.items()
        for row in assign_doc_ids(lang_texts)
    ]
    docs = create_documents_df(
        spark, [(0, texts[0], lang) for lang in [*by_language, None]], "lang string"
    )
    scored = quality.score_quality(
        docs, model, create_documents_df(spark, rows, "lang string")
    ).collect()
    thresholds = {x.lang: x.threshold for x in scored}
    assert thresholds["de"] == thresholds["en"]
    assert thresholds["fr"] > 1.1 * scored[0].perplexity
    assert thresholds[None] == max(thresholds[lang] for lang in by_language)


def test_only_documents_with_no_bad_label_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, None),
        (4, None, 0),
        (5, 1, 0),
    ]
    labels = spark.createDataFrame(
        [*labels, (5, 0, 0)], "doc_id long, quality int, toxic int"
    )
    trusted = quality.select_trusted_documents(
        create_documents_df(spark, assign_doc_ids(7 * ["text"])), labels
    )
    assert collect_sorted_tuples(trusted, "doc_id") == [(0,), (3,)]


def test_keeps_all_non_empty_docs_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "lang string")
    model = kneser_ney.train(empty_df)
    docs = create_documents_df(
        spark, [(n, generate_pareto_text(n, n), "en") for n in range(20)], "lang string"
    )
    assert quality.score_quality(docs, model, empty_df).filter("kept").count() == 19
    assert quality.score_quality(empty_df, model, empty_df).isEmpty()


def test_keep_rates_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 1
    scored = quality.score_quality(
        docs, *train_trusted_model(docs, labels.filter(~is_held_out))
    )
    held_out = scored.join(labels.filter(is_held_out), "doc_id").groupBy("quality")
    keep_rates = dict(held_out.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.5
