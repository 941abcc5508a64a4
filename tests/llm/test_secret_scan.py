"""Test secret scanning on held-out findings. All credentials in this file are fake."""

import hashlib
import json
import random
import string
from dataclasses import asdict

from lexwake.llm.secret_scan import (
    SecretModel,
    build_feature_columns,
    find_candidates,
    scan,
    train,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    collect_sorted_tuples,
)

WORDS = "account handler request manager builder factory service default window stream".split()
LABELS_SCHEMA = "doc_id long, start long, is_secret boolean"
FAKE_SECRET_KEY = "Zq8Xv3Lm9Tb2Rk7Wd4"


def made_up_finding(doc_id):
    """Generate a document and its label. False positives differ from secrets in only one signal."""
    rng = random.Random(doc_id)
    letters = "".join(rng.choices(string.ascii_letters, k=rng.randint(20, 32)))
    hex_digits = "".join(rng.choices("0123456789abcdef", k=32))
    key_prefix, value, path, is_secret = rng.choice(
        [
            ("token=", letters, "src/app.py", True),
            ("token=", hex_digits, "src/app.py", True),
            (
                "token=",
                "".join(map(str.title, rng.sample(WORDS, 4))),
                "src/app.py",
                False,
            ),
            ("token=", f"1{hex_digits[:6]}", "src/app.py", False),
            ("checksum=", hex_digits, "src/app.py", False),
            ("token=", hex_digits, "tests/app.py", False),
        ]
    )
    left_context = f"{' '.join(rng.sample(WORDS, 5))} {key_prefix}"
    return (doc_id, f"{left_context}{value} {rng.choice(WORDS)}", path), (
        doc_id,
        len(left_context),
        is_secret,
    )


def test_held_out_accuracy(spark):
    rows, labels = zip(*map(made_up_finding, range(900)))
    docs = create_documents_df(spark, rows, "path string")
    model = train(
        docs,
        spark.createDataFrame(labels[:600], LABELS_SCHEMA),
        max_findings=500,
        n_trees=15,
    )
    model = SecretModel(**json.loads(json.dumps(asdict(model))))
    predictions = collect_sorted_tuples(
        scan(docs.filter("doc_id >= 600"), model), "doc_id", "start", "is_secret"
    )
    assert len(predictions) == 300
    assert len(set(predictions) & set(labels)) >= 0.97 * 300


def test_extracts_candidates_and_features(spark):
    text = 'é😀 note: internationalisation https://a.b my db pass = "Window42" ok'
    candidates = find_candidates(
        create_documents_df(spark, [(1, text, "etc/App.ini")], "path string")
    )
    cues = ["path:etc", "path:app", "path:ini", "before:db", "before:pass", "after:ok"]
    assert collect_sorted_tuples(candidates, "start", "value", "cues") == [
        (text.index("Win"), "Window42", cues)
    ]
    features = candidates.select(
        *build_feature_columns(["wind", "ndow", "o'clock"], ["before:pass", "path:x"])
    )
    assert collect_sorted_tuples(features) == [
        (8, 6 / 8, 4 / 7, 0, 1 / 7, 1 / 7, 1 / 7, 0, 2 / 7, 0, 1, 0)
    ]


def test_excludes_only_single_plain_word_values(spark):
    # These passwords are fake test data.
    values = [
        "Summer#2024",
        "correct-horse-battery-staple",
        "P@ssw0rd123",
        "winter@home",
    ]
    cases = [(f"password={value} ok", value) for value in values]
    cases += [(f"db://ada:{value}@example.com/x", value) for value in values]
    plain_word_texts = [
        "password=Summer ok",
        'note: "überall", too',
        "db://ada:winter@example.com",
    ]
    rows = assign_doc_ids([text for text, _ in cases] + plain_word_texts)
    candidates = find_candidates(
        create_documents_df(spark, [(*row, None) for row in rows], "path string")
    )
    assert collect_sorted_tuples(candidates, "doc_id", "start", "value") == [
        (doc_id, text.index(value), value) for doc_id, (text, value) in enumerate(cases)
    ]


def test_edge_case_rows_with_model_trained_without_labels(spark):
    empty_df = create_documents_df(spark, [], "path string")
    model = train(empty_df, spark.createDataFrame([(1, 0, None)], LABELS_SCHEMA))
    assert scan(empty_df, model).isEmpty()

    blob = FAKE_SECRET_KEY * 2_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{FAKE_SECRET_KEY} {'word ' * 100_000}{FAKE_SECRET_KEY}",
        blob,
    ]
    rows = [
        (*row, None)
        for row in assign_doc_ids(texts) + 2 * [(None, f"x {FAKE_SECRET_KEY}")]
    ]
    findings = scan(create_documents_df(spark, rows, "path string"), model).filter(
        "is_secret"
    )
    expected = [
        (7, 0, FAKE_SECRET_KEY),
        (7, 500_019, FAKE_SECRET_KEY),
        (8, 0, blob),
        (None, 2, FAKE_SECRET_KEY),
    ]
    assert collect_sorted_tuples(
        findings, "doc_id", "start", "length", "fingerprint"
    ) == [
        (doc_id, start, len(value), hashlib.sha256(value.encode()).hexdigest())
        for doc_id, start, value in expected
    ]
