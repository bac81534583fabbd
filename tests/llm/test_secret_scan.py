"""Tests for secret detection and redaction. All credentials in this module are synthetic."""

import hashlib
import random
import re
import uuid
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from recorte.llm import queries, randomness, secret_scan
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose, read_table_rows
from tests.llm.randomness_by_hand import (
    detect_alphabet,
    reference_test_battery,
    reference_threshold,
    reference_p_value,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "toKen",
        "ſecret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ],
    *[
        "short",
        "longenough",
        "AKIA",
        "ABCDEF123456",
        "ABCDE",
        "0123456789abcdef",
        "f" * 31,
        "🙂é",
        "﻿",
    ],
]
NAME_PARTS = """Http Sha256 Ctx Get Set User Token Utf8 Base64 Xml Json Req Resp Impl Factory Config V2 Id Buf Mgr
    Handler Md5 Int32 Tls Url Db Async Parser""".split()
KEY_FORMATS = [
    *[("{}", length) for length in (16, 19, 24, 32)],
    ("https://hooks.example.org/services/incoming/webhook/{}", 24),
    ("https://example.org/api/account/reset/{}/confirm", 32),
    ("my_service_live_key_{}", 24),
]


def reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def secret_edge_case_rows():
    rng = random.Random(0)
    rows = [(100 + i, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(400)]
    return [
        *edge_case_rows(),
        *rows,
        (98, "token=secret: abcdefgh"),
        (99, "🙂 passwd:12345678 " * 5000),
    ]


def test_pattern_spans_match_regex_reference(spark):
    rows = secret_edge_case_rows()
    scanned_df = secret_scan.find_secrets(
        documents(spark, rows).withColumn("secrets", lit(1))
    )
    assert scanned_df.columns == ["doc_id", "text", "secrets_origem", "secrets"]
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != "random"])
        for row in scanned_df.collect()
    ]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_detects_secrets_at_minimum_length_but_not_below(spark):
    shortest = [
        "token=abcdefgh",
        "Secret' :  \"a.b.c.d.",
        "apikey=========",
        "AKIA" + "Q" * 12,
        "é" + "f" * 32,
    ]
    rows = list(enumerate([*shortest, *(text[:-1] for text in shortest)]))
    scanned_rows = secret_scan.find_secrets(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in scanned_rows if row.secrets) == list(
        range(len(shortest))
    )
    assert all(
        list(map(tuple, row.secrets)) == reference_spans(row.text)
        for row in scanned_rows
    )


def test_redacts_exactly_the_detected_spans(spark):
    docs = documents(spark, secret_edge_case_rows())
    expected = []
    for doc_id, text, spans in secret_scan.find_secrets(docs).collect():
        secret_offsets = {i for span in spans for i in range(span.start, span.end)}
        masked = text and "".join(
            "█" if i in secret_offsets else char for i, char in enumerate(text)
        )
        expected.append((doc_id, masked and re.sub("█+", "[SECRET]", masked)))
    assert_same_rows(secret_scan.redact_secrets(docs), expected)
    assert secret_scan.redact_secrets(documents(spark, [])).collect() == []


def test_detects_random_keys_with_high_recall_and_precision(spark):
    rng = random.Random(1)
    alphabets = list(randomness.ENCODINGS.values())
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 90)))
        for _ in range(1500)
    ]
    non_secrets = ["0123456789abcdefghijklmnopqrstuvwxyz", "ab12" * 7, "1" * 31]
    for seed in range(400):
        words = prose(seed, 7).encode("ascii", "ignore").decode().split()
        non_secrets += [
            "".join(words),
            "".join(map(str.title, words)) + "2",
            "/v2/" + "-".join(words),
        ]
        non_secrets += [
            "_".join(words).upper() + "_64",
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    rows = [
        (doc_id, f"use {token}, then stop")
        for doc_id, token in enumerate(keys + non_secrets)
    ]
    scanned_df = secret_scan.find_secrets(documents(spark, rows))
    flagged_ids = np.array([row.doc_id for row in scanned_df.collect() if row.secrets])
    assert np.count_nonzero(flagged_ids < len(keys)) >= 0.97 * len(keys)
    assert np.count_nonzero(flagged_ids >= len(keys)) <= 0.02 * len(flagged_ids)


def test_redacts_keys_without_digits_but_not_long_words(spark):
    rng = random.Random(4)
    alphabets = [
        ascii_lowercase,
        ascii_uppercase,
        ascii_letters,
        ascii_letters + "+/",
        ascii_letters + "-_",
    ]
    # These keys are synthetic test data.
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in [20, 24, 40, 90] * 50
    ]
    words = [
        "internationalization",
        "inconstitucionalissimamente",
        "Rechtsschutzversicherung",
        "ELECTROENCEPHALOGRAM",
    ]
    words += [
        "AbstractSingletonProxyFactory",
        "valor_remuneracao_media",
        "/usr/local/share/fonts",
        "x" * 40,
        "-" * 40,
    ]
    rows = [
        (doc_id, f"use {token}, then stop") for doc_id, token in enumerate(keys + words)
    ]
    text_by_id = dict(secret_scan.redact_secrets(documents(spark, rows)).collect())
    is_redacted = np.array(
        [text_by_id[doc_id] == "use [SECRET], then stop" for doc_id in range(len(keys))]
    )
    assert is_redacted.reshape(len(alphabets), -1).mean(axis=1).min() >= 0.97
    assert all(text_by_id[doc_id] == text for doc_id, text in rows[len(keys) :])


def test_detects_short_and_embedded_keys_among_many_identifiers(spark):
    rng, positives = random.Random(5), []
    for template, length in KEY_FORMATS:
        keys = [
            "".join(rng.choices(ascii_letters + digits, k=length)) for _ in range(60)
        ]
        positives += [(f"é {template.format(key)} end", key) for key in keys]
    identifiers = [
        "".join(rng.choices(NAME_PARTS, k=rng.randint(5, 8)))
        for _ in range(20 * len(positives))
    ]
    texts = [text for text, _ in positives] + identifiers
    spans_by_id = dict(
        secret_scan.find_secrets(documents(spark, list(enumerate(texts))))
        .drop("text")
        .collect()
    )

    is_detected = [
        any(key in text[start:end] for _, start, end in spans_by_id[i])
        for i, (text, key) in enumerate(positives)
    ]
    false_positives = sum(
        bool(spans_by_id[i]) for i in range(len(positives), len(texts))
    )
    for (_, length), recall in zip(
        KEY_FORMATS,
        np.reshape(is_detected, (len(KEY_FORMATS), -1)).mean(axis=1),
        strict=True,
    ):
        assert recall >= (0.85 if length < secret_scan.SHORT_TOKEN_LENGTH else 0.9)
    assert false_positives / (false_positives + sum(is_detected)) <= 0.05
    assert all(len(spans) <= 1 for spans in spans_by_id.values())


def test_p_values_and_thresholds_match_numpy_reference(spark):
    rng = random.Random(6)
    alphabets = (randomness.ENCODINGS | randomness.LETTER_ENCODINGS).values()
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (16, 33, 200)
    ]
    tokens += ["".join(rng.choices(NAME_PARTS, k=6)) for _ in range(20)]
    token_col = col("text")
    encoding_col = randomness.detect_encoding(col("text"))
    p_value_cols = randomness.randomness_p_values(
        token_col, encoding_col
    ), randomness.p_value(token_col, encoding_col)
    for text, battery_p_values, p_value in (
        documents(spark, list(enumerate(tokens)))
        .select(token_col, *p_value_cols)
        .collect()
    ):
        assert battery_p_values == pytest.approx(
            reference_test_battery(text, detect_alphabet(text)), rel=0.01
        )
        assert p_value == pytest.approx(reference_p_value(text), rel=0.02)

    np_rng = np.random.default_rng(6)
    strata = {
        str(n_negatives): np.r_[
            np_rng.uniform(size=200), np_rng.beta(0.3, 9, n_negatives)
        ]
        for n_negatives in (0, 30, 300, 3000)
    }
    rows = [
        (name, p_value)
        for name, p_values in strata.items()
        for p_value in p_values.tolist()
    ]
    thresholds_df = randomness.compute_thresholds(
        spark.createDataFrame(rows, "stratum string, p_value double"), 0.05, 0.01
    )
    assert dict(thresholds_df.collect()) == {
        name: reference_threshold(p_values, 0.05, 0.01)
        for name, p_values in strata.items()
    }


def run_test_battery(spark, tokens, encoding):
    tokens_df = documents(spark, list(enumerate(tokens))).orderBy("doc_id")
    p_values_df = tokens_df.select(
        randomness.randomness_p_values(col("text"), lit(encoding)).alias("tests")
    )
    return np.array(
        [
            [*p_values, combined]
            for p_values, combined in p_values_df.select(
                "*", randomness.fisher_combined_p_value(col("tests"))
            ).collect()
        ]
    )


@pytest.mark.parametrize("encoding, length", [("hex", 64), ("base64", 200)])
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding, length):
    rng = random.Random(2)
    tokens = [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for _ in range(1500)
    ]
    p_values = run_test_battery(spark, tokens, encoding)
    assert (p_values < 0.05).mean(axis=0) == pytest.approx(0.05, abs=0.025)
    assert (p_values < 0.5).mean(axis=0) == pytest.approx(0.5, abs=0.08)


def test_each_randomness_test_detects_its_target_pattern(spark):
    non_random_tokens = [
        "3a1b0927465801935274" * 4,
        "07a7b0c7" * 8,
        "0f1e2d3c4b5a6978" * 4,
        "00ff007878ff11ee87870" * 9,
    ]
    assert (run_test_battery(spark, non_random_tokens, "hex").diagonal() < 0.001).all()


def test_threshold_increases_only_in_strata_dominated_by_non_secrets(spark):
    rng = np.random.default_rng(3)
    positives = rng.uniform(size=4000)
    negatives = rng.beta(0.5, 12, 8000)
    rows = [("long", p) for p in positives.tolist()] + [
        ("short", p) for p in [*positives.tolist(), *negatives.tolist()]
    ]
    rows += [("one key", 0.2), ("one word", 0.002)]
    thresholds = dict(
        randomness.compute_thresholds(
            spark.createDataFrame(rows, "stratum string, p_value double"), 0.05, 0.01
        ).collect()
    )
    assert (
        thresholds["long"] < 0.001
        and thresholds["one key"] <= 0.2
        and thresholds["one word"] > 0.002
    )
    false_positives, true_positives = (
        np.count_nonzero(values >= thresholds["short"])
        for values in (negatives, positives)
    )
    assert false_positives / (
        false_positives + true_positives
    ) < 0.1 and true_positives > 0.65 * len(positives)


def test_secrets_query_counts_and_hashes_spans_without_python_udfs_or_shuffle(
    spark, large_tables
):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result_df = queries.document_secrets(spark, large_tables)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = result_df.collect()
    expected = [
        build_expected_row(*row)
        for row in read_table_rows(large_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256
        assert bool(pattern_spans) == bool(row.spans), "prose was taken for a secret"
