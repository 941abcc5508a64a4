"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex finds *candidates*. A forest trained on manually labelled findings classifies each by
its length, character transitions, dictionary coverage, document path and surrounding words. The
trees are compiled to SQL, so a scan runs no Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.llm.documents import ROW_KEY, row_key, text_or_empty
from lexwake.llm.steps import store, store_and_aggregate
from lexwake.scaling.frames import select_once

_KEY_CHARACTER = r"[A-Za-z0-9_+/-]"
_VALUE_CHARACTER = r"""[^\s"'=:,;]"""
_PLAIN_WORD = r"\p{L}?\p{Ll}++"
_AFTER_SIGN = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)"""
# An @ terminates the value only in ``scheme://user:password@host``, where the last one is used.
_AFTER_URL_USER = r"(?<=:)(?=[^\s\"'=:,;/@]*+@)(?<=://[^\s/:]{0,256}:)"
_URL_PASSWORD = rf"(?!{_PLAIN_WORD}@(?![^\s\"'=:,;/@]*+@))[^\s\"'=:,;/]{{6,}}(?=@)"
_OTHER_VALUE = rf"(?!{_PLAIN_WORD}(?!{_VALUE_CHARACTER})){_VALUE_CHARACTER}{{6,}}"
_ASSIGNED_VALUE = rf"{_AFTER_SIGN}(?:{_AFTER_URL_USER}{_URL_PASSWORD}|(?!{_AFTER_URL_USER}){_OTHER_VALUE})"
_OPAQUE_TOKEN = (
    rf"(?={_KEY_CHARACTER}{{16}})(?={_KEY_CHARACTER}+?[0-9A-Z]){_KEY_CHARACTER}++"
)
# Match an assigned value or any long token, unless it is a single plain word.
CANDIDATE = rf"(?<!{_KEY_CHARACTER})(?:{_OPAQUE_TOKEN}|{_ASSIGNED_VALUE})"

# Types of transition between adjacent characters.
TRANSITIONS = (
    r"[a-z](?=[a-z])",
    r"[A-Z](?=[A-Z])",
    r"[0-9](?=[0-9])",
    r"[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})",
    r"(?i)[aeiou](?=[a-z&&[^aeiou]])",
    r"(.)(?=\1)",
)
WORD_LENGTHS = range(4, 11)
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretModel:
    """A trained scanner stored as plain text, JSON-serializable via ``dataclasses.asdict``.

    Each tree is a SQL expression over the columns ``f0``, ``f1``, ... that evaluates to 0 or 1.
    """

    dictionary: Sequence[str]
    cues: Sequence[str]
    trees: Sequence[str]


def _extract_cues(prefix: str, text: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)
    return F.transform(matches, lambda word: F.concat(F.lit(f"{prefix}:"), word))


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return the ``ROW_KEY``, ``path``, ``start``, ``value`` and ``cues`` of each candidate.

    ``start`` is a zero-based character offset. The cues are context words: those in the path, the
    two before the value and the one after it.
    """
    matches = F.regexp_extract_all(text_or_empty(), F.lit(CANDIDATE), 0).alias("values")
    texts = select_once(
        docs, *row_key(), F.col(path).cast("string").alias("path"), "text", matches
    )
    texts = texts.filter(F.size("values") > 0)
    texts = select_once(
        texts, *ROW_KEY, "path", "values", F.split("text", CANDIDATE).alias("gaps")
    )

    def add_context(value: Column, index: Column) -> Column:
        before = F.col("gaps")[index]
        after = F.col("gaps")[index + 1]
        return F.struct(
            index.alias("number"),
            value.alias("value"),
            (F.length(before) + F.length(value)).alias("advance"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    candidates = texts.select(
        *ROW_KEY, "path", F.inline(F.transform("values", add_context))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy(*ROW_KEY, "path").orderBy("number"))
    cues = F.concat(
        _extract_cues("path", F.coalesce("path", F.lit("")), r"([a-z]+)"),
        _extract_cues(
            "before", F.col("before"), r"([a-z]++)(?=(?:[^a-z]++[a-z]++)?[^a-z]*+$)"
        ),
        _extract_cues("after", F.col("after"), r"^[^a-z]*([a-z]+)"),
    )
    start = (end - F.length("value")).alias("start")
    return candidates.select(
        *ROW_KEY, "path", start, "value", F.array_distinct(cues).alias("cues")
    )


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Return the fraction of characters in ``value`` that are covered by a dictionary word."""
    word_literals = (
        ", ".join(f"'{word}'" for word in dictionary if word.isalpha()) or "NULL"
    )
    longest_match = f"""array_max(transform(
        sequence({WORD_LENGTHS[0]}, {WORD_LENGTHS[-1]}),
        n -> if(length(ahead) >= n AND left(ahead, n) IN ({word_literals}), n, 0)))"""
    match_lengths = f"""transform(
        regexp_extract_all(lower(value), '(?=([a-z]{{0,{WORD_LENGTHS[-1]}}})).', 1),
        ahead -> {longest_match})"""
    return F.expr(f"""aggregate(
        {match_lengths},
        named_struct('to_go', 0, 'covered', 0),
        (state, reach) -> named_struct(
            'to_go', greatest(state.to_go, reach) - 1,
            'covered', state.covered + if(greatest(state.to_go, reach) > 0, 1, 0)),
        state -> state.covered / length(value))""")


def build_feature_columns(
    dictionary: Sequence[str], cues: Sequence[str]
) -> list[Column]:
    """Build the feature columns ``f0``, ``f1``, ... used to classify a candidate."""
    length = F.length("value")
    features = [
        length,
        _dictionary_coverage(dictionary),
        *(
            F.regexp_count("value", F.lit(pattern)) / (length - 1)
            for pattern in TRANSITIONS
        ),
        *(F.array_contains("cues", cue) for cue in cues),
    ]
    return [feature.cast("double").alias(f"f{i}") for i, feature in enumerate(features)]


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Compile one subtree to SQL from the If, Else and Predict lines of Spark's debug string."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_as_sql(lines)
    next(lines)
    return f"if(f{feature} <= {threshold}D, {left_sql}, {_tree_as_sql(lines)})"


def _most_frequent(values: DataFrame, n: int) -> list[str]:
    counts = values.toDF("value").groupBy("value").count()
    return [
        row["value"]
        for row in counts.orderBy(F.desc("count"), "value").limit(n).collect()
    ]


def train(
    docs: DataFrame,
    findings: DataFrame,
    path: str = "path",
    max_findings: int = 20_000,
    dictionary_words: int = 4_000,
    n_cues: int = 64,
    n_trees: int = 31,
    seed: int = 0,
    corpus: DataFrame | None = None,
) -> SecretModel:
    """Train on ``findings (doc_id, start, is_secret)``, the labelled candidates of ``docs``.

    At most ``max_findings`` are used, sampled by hash. The dictionary holds the most frequent words
    in the full texts of ``corpus``, which defaults to ``docs``, and the cues are the most frequent
    ones in the findings. Labels that are null or match no candidate are ignored; if none remain,
    the model classifies every candidate as a secret.
    """
    labels = findings.select(
        "doc_id", "start", F.col("is_secret").cast("double").alias("label")
    )
    examples = find_candidates(docs, path).join(labels.dropna(), ["doc_id", "start"])
    sort_key = F.xxhash64(*ROW_KEY, "start", "label", F.lit(seed))
    examples, n_examples = store_and_aggregate(
        examples.orderBy(sort_key).limit(max_findings), F.count("*")
    )
    if not n_examples:
        return SecretModel([], [], ["1"])

    word_pattern = rf"\b[a-z]{{{WORD_LENGTHS[0]},{WORD_LENGTHS[-1]}}}\b"
    corpus = docs if corpus is None else corpus
    words = corpus.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(word_pattern), 0))
    )
    dictionary = _most_frequent(words, dictionary_words)
    cues = _most_frequent(examples.select(F.explode("cues")), n_cues)
    features = store(
        examples.select(
            "label", F.array(*build_feature_columns(dictionary, cues)).alias("x")
        )
    )
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=12, featureSubsetStrategy="onethird", seed=seed
    ).fit(features.select("label", array_to_vector("x").alias("features")))
    trees = [
        _tree_as_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretModel(dictionary, cues, trees)


def scan(
    docs: DataFrame, model: SecretModel, path: str = "path", min_votes: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, path, start, length, fingerprint, votes, is_secret)`` for every candidate.

    ``votes`` is the fraction of trees that predict a secret; ``is_secret`` is true when it is at
    least ``min_votes``. The value itself is not returned, only its SHA-256 as ``fingerprint``.
    Texts are scanned in full.

    A null or empty text has no candidates, a null path has no words, and a null id is passed
    through. Duplicate rows are reported once. Other columns are ignored.
    """
    finding_columns = ["doc_id", "path", "start", "length", "fingerprint"]
    candidates = find_candidates(docs, path).withColumns(
        {"length": F.length("value"), "fingerprint": F.sha2("value", 256)}
    )
    candidates = select_once(candidates, *finding_columns, "value", "cues")
    features = select_once(
        candidates,
        *finding_columns,
        *build_feature_columns(model.dictionary, model.cues),
    )
    votes = F.expr(
        f"aggregate(array({', '.join(model.trees)}), 0, (n, vote) -> n + vote)"
    )
    predictions = features.select(
        *finding_columns, (votes / len(model.trees)).alias("votes")
    )
    return predictions.withColumn("is_secret", F.col("votes") >= min_votes)
