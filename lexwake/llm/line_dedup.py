"""Remove lines whose template recurs across documents, using only DataFrame operations.

Lines are parsed like log messages, with a fixed-depth tree (He et al., "Drain", 2017). The first
level is the token count and the next levels are the leading tokens; the path to a *leaf* is a
grouping key. Within a leaf, a token that appears at the same position in enough lines is
*constant*, and any other is a variable field. Using aggregate counts instead of sequential parsing
makes the templates independent of input order.

Long lines are also matched verbatim, without a template: they recur if two unrelated texts match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.documents import (
    ROW_KEY,
    bind,
    null_safe_join,
    row_key,
    unwrap_rows,
    text_or_empty,
    words,
    wrap_rows,
)
from lexwake.llm.steps import store
from lexwake.scaling.frames import select_once
from lexwake.scaling.joins import broadcast_if_small, prepare_for_skew_join

WILDCARD = "<*>"
# Matches tokens that look like variables: anything with a digit, email addresses and URLs.
VARIABLE_TOKEN = r"(?<!\S)\S*?(?:\d|@|://)\S*"

_LINE_KEY = ["leaf", "line_hash"]
_LONG_LINE_KEY = ["leaf", "words_hash"]


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines into templates.

    The first ``depth`` tokens select the leaf. A line matches a template if at least a
    ``similarity`` fraction of its remaining tokens match. A token is constant, and a template is
    recurring, if it appears in at least ``min_documents`` distinct texts.

    Below that threshold, a line of at least ``long_line_words`` words is recurring if it appears
    verbatim in two unrelated texts. Texts are related if the Jaccard similarity of their two-word
    shingles is at least ``related_share``.
    """

    depth: int = 2
    similarity: float = 0.5
    min_documents: int = 5
    # Shorter lines, such as headings, can be the same in two texts by chance.
    long_line_words: int = 8
    # Exempts versions of the same text, which would otherwise all lose their shared content.
    related_share: float = 0.5


def _mask_variable_tokens(text: Column) -> Column:
    return F.regexp_replace(text, VARIABLE_TOKEN, WILDCARD)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _explode_keyed_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's ``ROW_KEY``, ``line_number``, ``line``, ``_LINE_KEY`` and ``words_hash`` (null if short)."""

    def build_keys(tokens: Column) -> Column:
        prefix = _mask_variable_tokens(
            F.array_join(F.slice(tokens, 1, tree.depth), " ")
        )
        return F.struct(
            F.when(F.size(tokens) > 0, F.xxhash64(F.size(tokens), prefix)).alias(
                "leaf"
            ),
            F.when(F.size(tokens) >= tree.long_line_words, F.xxhash64(tokens)).alias(
                "words_hash"
            ),
        )

    lines = select_once(docs, *row_key(), _split_lines(text_or_empty()).alias("lines"))
    lines = lines.select(*ROW_KEY, F.posexplode("lines").alias("line_number", "line"))
    lines = select_once(
        lines, "*", bind(words(F.col("line")), build_keys).alias("keys")
    )
    line_hash = F.xxhash64("line").alias("line_hash")
    return lines.select(*ROW_KEY, "line_number", "line", "keys.*", line_hash)


def _filter_dissimilar_pairs(
    pairs: DataFrame, docs: DataFrame, threshold: float
) -> DataFrame:
    """Keep the text hash pairs ``(a, b)`` whose exact Jaccard similarity is below ``threshold``."""

    def hash_shingles(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.array_distinct(
            F.transform(next_tokens, lambda x, i: F.xxhash64(tokens[i], x))
        )

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            df = df.join(
                shingle_sets.select("text_hash", column).toDF(side, f"of_{side}"), side
            )
        return df

    paired_hashes = pairs.select(
        F.explode(F.array("a", "b")).alias("text_hash")
    ).distinct()
    texts = select_once(docs, *row_key(), "text")
    texts = texts.join(broadcast_if_small(paired_hashes), "text_hash", "left_semi")
    texts = texts.select("text_hash", "text").distinct()
    shingle_sets = select_once(
        texts, "text_hash", bind(words(F.col("text")), hash_shingles).alias("shingles")
    )
    shingle_sets = store(shingle_sets.withColumn("n_shingles", F.size("shingles")))

    # Compare set sizes first to avoid shuffling a long text's shingles to every short text quoting it.
    is_size_mismatch = F.least("of_a", "of_b") < threshold * F.greatest("of_a", "of_b")
    pair_sizes = join_both_sides(pairs, "n_shingles")
    union_size = F.size(F.array_union("of_a", "of_b"))
    is_dissimilar = F.size("of_a") + F.size("of_b") < (1 + threshold) * union_size
    dissimilar = join_both_sides(
        pair_sizes.filter(~is_size_mismatch).select("a", "b"), "shingles"
    ).filter(is_dissimilar)
    return (
        pair_sizes.filter(is_size_mismatch)
        .select("a", "b")
        .union(dissimilar.select("a", "b"))
    )


def _find_shared_long_lines(
    keys: DataFrame, docs: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return ``(leaf, words_hash, n_documents)`` for long lines recurring in fewer than ``min_documents`` texts."""
    occurrences = keys.filter(F.col("words_hash").isNotNull()).distinct()
    counts = occurrences.groupBy(*_LONG_LINE_KEY).agg(F.count("*").alias("n_documents"))
    candidates = prepare_for_skew_join(
        counts.filter(F.col("n_documents").between(2, tree.min_documents - 1))
    )
    line_cols = [*_LONG_LINE_KEY, "n_documents"]
    pairs = store(
        occurrences.join(candidates, _LONG_LINE_KEY)
        .groupBy(*line_cols)
        .agg(F.collect_list("text_hash").alias("texts"))
        .withColumn("a", F.explode("texts"))
        .select(*line_cols, "a", F.explode("texts").alias("b"))
        .filter("a < b")
    )
    unrelated = _filter_dissimilar_pairs(
        pairs.select("a", "b").distinct(), docs, tree.related_share
    )
    return pairs.join(unrelated, ["a", "b"], "left_semi").select(*line_cols).distinct()


def _render_template(constants: Column, n_tokens: Column) -> Column:
    """Build a line's template string from its sorted constant ``(position, token)`` pairs."""

    def prepend_wildcards(constant: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(constants, index - 1)["position"], F.lit(-1))
        wildcards = F.repeat(F.lit(f"{WILDCARD} "), constant["position"] - previous - 1)
        return F.concat(wildcards, constant["token"])

    n_trailing = n_tokens - F.element_at(constants, -1)["position"] - 1
    rendered = F.array_join(F.transform(constants, prepend_wildcards), " ")
    return F.concat(rendered, F.repeat(F.lit(f" {WILDCARD}"), n_trailing))


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``_LINE_KEY`` and ``template`` of each distinct line that matches a template."""

    def unmask_if_all_wildcards(masked: Column) -> Column:
        has_literal = F.exists(masked, lambda token: token != WILDCARD)
        return F.when(has_literal, masked).otherwise(words(F.col("line")))

    distinct_lines = lines.groupBy(*_LINE_KEY, "line").agg(
        F.count_distinct("text_hash").alias("n_texts")
    )
    tokens = bind(
        words(_mask_variable_tokens(F.col("line"))), unmask_if_all_wildcards
    ).alias("tokens")
    line_tokens = select_once(
        store(distinct_lines), *_LINE_KEY, "n_texts", tokens
    ).select(
        *_LINE_KEY,
        "n_texts",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("tokens").alias("position", "token"),
    )
    token_key = ["leaf", "position", "token"]
    support = line_tokens.groupBy(*token_key).agg(F.sum("n_texts").alias("support"))
    constant_tokens = prepare_for_skew_join(
        support.filter(F.col("support") >= tree.min_documents)
    )
    n_matching = F.count_if(F.col("position") >= tree.depth)
    is_similar = n_matching >= tree.similarity * (F.col("n_tokens") - tree.depth)
    return (
        line_tokens.join(constant_tokens, token_key, "left_semi")
        .groupBy(*_LINE_KEY, "n_tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token"))).alias(
                "constants"
            ),
            (is_similar & F.bool_or(F.col("token") != WILDCARD)).alias("fits"),
        )
        .filter("fits")
        .select(
            *_LINE_KEY,
            _render_template(F.col("constants"), F.col("n_tokens")).alias("template"),
        )
    )


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring line's ``ROW_KEY``, 0-based ``line_number``, ``template`` and ``n_documents``."""
    lines = _explode_keyed_lines(docs, tree)
    keys = store(lines.select(*_LONG_LINE_KEY, "text_hash"))
    shared_lines = store(_find_shared_long_lines(keys, docs, tree))
    frequent_leaves = (
        keys.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    )
    candidate_leaves = broadcast_if_small(
        store(frequent_leaves.select("leaf").union(shared_lines.select("leaf")))
    )
    lines = store(lines.join(candidate_leaves, "leaf", "left_semi"))
    templates = store(
        _extract_templates(lines, tree).withColumn(
            "template_hash", F.xxhash64("template")
        )
    )
    parsed = lines.join(templates, _LINE_KEY)
    template_key = ["leaf", "template_hash"]
    counts = parsed.groupBy(*template_key).agg(
        F.count_distinct("text_hash").alias("n_documents")
    )
    recurring = prepare_for_skew_join(
        counts.filter(F.col("n_documents") >= tree.min_documents)
    )
    match_cols = [*_LINE_KEY, F.struct("n_documents", "template").alias("verdict")]
    template_matches = templates.join(recurring, template_key).select(*match_cols)
    exact_matches = lines.join(shared_lines, _LONG_LINE_KEY)
    exact_matches = exact_matches.withColumn(
        "template", F.array_join(words(F.col("line")), " ")
    )
    matches_by_line = template_matches.union(exact_matches.select(*match_cols)).groupBy(
        *_LINE_KEY
    )
    matched = lines.join(
        prepare_for_skew_join(matches_by_line.agg(F.max("verdict").alias("verdict"))),
        _LINE_KEY,
    )
    return matched.select(
        *ROW_KEY, "line_number", "verdict.template", "verdict.n_documents"
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), count: str | None = None
) -> DataFrame:
    """Remove the lines found by :func:`find_recurring_lines` from ``text``.

    ``count`` names an optional output column for the number of lines removed.

    Lines are split on line feeds. Blank lines are always kept, and lines with only numbers or URLs
    are matched literally. Exact duplicate texts count as one document and are left for document
    deduplication. Repetition within a document does not make a template recurring. Groups of fewer
    than ``min_documents`` near-duplicates also keep any lines not found in an unrelated text.

    All rows are returned, including duplicates. A null text stays null, and a text with all its
    lines removed becomes empty.
    """

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    dropped = find_recurring_lines(docs, tree).groupBy(*ROW_KEY)
    dropped = store(dropped.agg(F.collect_set("line_number").alias("dropped")))
    text = F.col("row.text")
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
    cleaned = F.when(n_dropped == 0, text).otherwise(
        bind(_split_lines(text), join_remaining_lines)
    )
    joined = null_safe_join(wrap_rows(docs), dropped, ROW_KEY, "left")
    return unwrap_rows(joined, text=cleaned, **({count: n_dropped} if count else {}))
