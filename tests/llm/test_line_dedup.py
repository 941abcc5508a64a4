"""Test template line deduplication on hand-computed cases. All names and addresses are fake."""

from lexwake.llm.line_dedup import (
    TemplateTree,
    drop_template_lines,
    find_recurring_lines,
)
from tests.costs import stage_costs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_random_text,
    collect_sorted_tuples,
)

TREE = TemplateTree(min_documents=3)
NAMES = ["ada", "bo", "cy"]


def test_variable_fields_become_wildcards(spark):
    texts = [
        "\n".join(
            [
                f"Posted by {name} on 2020-01-0{n} in News",
                f"{n + 7} comments so far",
                f"Write to {name}@example.com",
                f"Half agrees here {name}",
                f"Too few agree {name} {name}",
                f"{name} leads this line differently",
                f"{n} {n + 10}",
                "12 34",
            ]
        )
        for n, name in enumerate(NAMES)
    ]
    actual = find_recurring_lines(
        create_documents_df(spark, assign_doc_ids(texts)), TREE
    ).filter("doc_id = 1")
    assert collect_sorted_tuples(actual, "line_number", "template", "n_documents") == [
        (0, "Posted by <*> on <*> in News", 3),
        (1, "<*> comments so far", 3),
        (2, "Write to <*>", 3),
        (3, "Half agrees here <*>", 3),
        (7, "12 34", 3),
    ]


def test_drops_only_lines_in_enough_distinct_texts(spark):
    footer = "All rights reserved."
    rare_line = "Only two texts have this line."
    long_text = "\n".join(generate_random_text(n, 5) for n in range(20_000))
    changed = [
        (1, f"first\n\n{footer}\nlast\n", "first\n\nlast\n"),
        (2, f"  All rights\treserved.\r\n{rare_line}", rare_line),
        (2, f"{footer}\n{footer}", ""),
        (None, f"{rare_line}\n{footer}", rare_line),
        (3, f"{long_text}\n{footer}", long_text),
        *2 * [(4, f"{footer}\nrepeated row", "repeated row")],
    ]
    unchanged = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *5 * ["copies of a text"], 5 * "again and again\n"], 10
    )
    rows = changed + [(doc_id, text, text) for doc_id, text in unchanged]
    cleaned = drop_template_lines(
        create_documents_df(spark, [row[:2] for row in rows]), TREE, "n_dropped"
    )
    expected = [
        (i, after, (before or "").count("All rights"), "mine")
        for i, before, after in rows
    ]
    assert collect_sorted_tuples(
        cleaned, "doc_id", "text", "n_dropped", "lines"
    ) == sorted(expected, key=repr)


def test_drops_long_line_from_two_unrelated_texts_but_not_near_duplicates(spark):
    passage = generate_random_text(1, 60)
    eight_words = generate_random_text(2, 8)
    seven_words = generate_random_text(3, 7)
    shared_line = generate_random_text(4, 20)
    bodies = [generate_random_text(n, 80) for n in range(10, 13)]
    cases = [
        (
            f"{bodies[0]}\n{passage}\n{seven_words}\n{eight_words}",
            f"{bodies[0]}\n{seven_words}",
        ),
        (f" {passage}\r\n{bodies[1]}\n{seven_words}", f"{bodies[1]}\n{seven_words}"),
        *6 * [(f"quoted\n{eight_words}", "quoted")],
        2 * (f"{shared_line}\n{bodies[2]}",),
        2 * (f"{shared_line}\n{apply_random_edits(bodies[2], 0, 2)}",),
    ]
    before, after = zip(*cases)
    cleaned = drop_template_lines(create_documents_df(spark, assign_doc_ids(before)))
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == sorted(
        assign_doc_ids(after), key=repr
    )


def test_lines_that_cannot_recur_are_not_shuffled(spark, configured):
    texts = [
        f"{generate_random_text(n, 2000 + n)}\nAll rights reserved." for n in range(100)
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1"}), stage_costs(
        spark
    ) as stages:
        assert find_recurring_lines(
            create_documents_df(spark, assign_doc_ids(texts))
        ).count() == len(texts)
    assert max(stage.shuffled_bytes for stage in stages) < sum(map(len, texts)) / 10


def test_empty_input(spark):
    assert drop_template_lines(create_documents_df(spark, [])).isEmpty()
