"""Tests for guess cost estimation and secret scanning. All passwords, keys and tokens are fake."""

import hashlib
import math
import random
import re
from functools import cache

import pytest

from tallyhall.llm import guess_cost, queries
from tallyhall.llm.guess_cost import COMMON_WORDS, find_min_cost_segmentation
from tallyhall.llm.secret_scan import HARD_TO_GUESS, get_frequent_words, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
)

RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def shapes_by_hand(text, whole=False):
    detectors = [
        (
            "assign",
            re.compile(SECRET_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("nogard1987", ["word", "date"]),
        ("qwertyuiop", ["walk"]),
        ("kPzkPzkPzkPz", ["repeat"]),
        ("Summer24.12.2019xQ9k", ["word", "date", "brute_force"]),
    ],
)
def test_segments_passwords_into_expected_patterns(password, patterns):
    _, segments = find_min_cost_segmentation(password, RANKS)
    assert [segment.pattern for segment in segments] == patterns
    assert (
        "".join(password[segment.start : segment.stop] for segment in segments)
        == password
    )


@pytest.mark.parametrize("seed", range(50))
def test_segmentation_has_minimum_cost(seed):
    fragments = [
        "pass",
        "word",
        "Admin",
        "1999",
        "0102",
        "asdf",
        "aaa",
        "xyxy",
        "7",
        "Q",
        "!",
        "é",
    ]
    password = "".join(random.Random(seed).choices(fragments, k=6))
    matches = list(guess_cost.matches_by_start(password, RANKS))

    @cache
    def compute_min_cost(start):
        stops = range(start + 1, len(password) + 1)
        brute_force = [
            (stop, sum(map(guess_cost.brute_force_cost, password[start:stop])))
            for stop in stops
        ]
        candidates = (
            brute_force + [match[1:] for match in matches[start]] if brute_force else []
        )
        return min(
            (
                cost + math.log10(5) + compute_min_cost(stop)
                for stop, cost in candidates
            ),
            default=0,
        )

    assert find_min_cost_segmentation(password, RANKS)[0] == pytest.approx(
        compute_min_cost(0) - math.log10(5)
    )


def test_pattern_findings_match_reference_regexes_on_random_text(spark):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    fragments += [
        "token=",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "0123456789ab",
        "abc",
        "z",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ] + EDGE_CASE_TEXTS
    rows = sorted(scan_secrets(make_documents(spark, texts)).collect())
    pattern_spans = [
        [f[:3] for f in row.findings if f.kind != HARD_TO_GUESS] for row in rows
    ]
    assert pattern_spans == list(map(shapes_by_hand, texts))


def test_guess_cost_distinguishes_secrets_from_placeholders(spark):
    masked_by_text = {
        "é pwd: x7#Kq!9zLw, ok": "é pwd: [SECRET], ok",
        "The passphrase is 'vY3 k$8 Tq1w'.": "The passphrase is '[SECRET]'.",
        "db://me:Zk8qP2xw7T@host": "db://me:[SECRET]@host",
        "run --token R4nd0mXq9Lz": "run --token [SECRET]",
        "password=abcdef#Zq81!kW": "password=[SECRET]",
        "pwd: changeme2024": None,
        "pwd = <your_password>": None,
        "passcode: xxxxxxxxxxxxxxxxxxxx": None,
        "pwd=qwertyuiop12345": None,
        "The token is extraordinary.": None,
        "x7#Kq!9zLw stands in no such place": None,
    }
    rows = sorted(
        scan_secrets(make_documents(spark, masked_by_text), ["extraordinary"]).collect()
    )
    assert [row.masked_text for row in rows] == list(masked_by_text.values())


def test_handles_edge_case_rows_and_long_values(spark):
    secret = random.Random(0).randbytes(10_000).hex()
    long_text = f"{generate_text(1, 200_000)} pwd: {secret}"
    scanned_df = scan_secrets(
        documents(spark, [(None, long_text), (1, "token=abcdef"), (1, "token=abcdef")])
    )
    null_id_spans, first_spans, second_spans = (
        [f[:3] for f in row.findings] for row in scanned_df.collect()
    )
    assert null_id_spans == [
        (k, len(long_text) - len(secret), len(long_text))
        for k in ("hex", HARD_TO_GUESS)
    ]
    assert first_spans == second_spans != []
    assert scan_secrets(make_documents(spark, [])).isEmpty()


def test_dictionary_contains_only_frequent_words(spark):
    docs = make_documents(
        spark, ["Pear, pear. Fig x9y once", None, *["pear fig x9y"] * 9]
    )
    assert get_frequent_words(docs) == ["pear", "fig"]
    assert get_frequent_words(
        make_documents(spark, ["fig " * 10, "pear " * 20, "plum " * 40]), 2
    ) == [
        "plum",
        "pear",
    ]
    assert get_frequent_words(make_documents(spark, [])) == []


def test_duplicated_secret_is_excluded_from_dictionary(spark):
    secret_text = "The password is xkqjzmwpvb"
    near_duplicates = [
        f"{secret_text}. Note {n}: type Xkqjzmwpvb again" for n in range(12)
    ]
    benign_texts = ["The token is extraordinary.", "An extraordinary day"] * 10
    docs = make_documents(spark, [secret_text] * 12 + near_duplicates + benign_texts)
    words = get_frequent_words(docs)
    rows = sorted(scan_secrets(docs, words).collect())
    spans = [[finding[:3] for finding in row.findings] for row in rows]
    assert spans.count([(HARD_TO_GUESS, 16, 26)]) == 24 and not any(spans[24:])
    assert "xkqjzmwpvb" not in words and {"password", "extraordinary"} <= set(words)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    base_spans = {
        "😀 Token = 'aaaaaa' token=short": "assign:2:17",
        f"secret={'a' * 24}": "assign:0:31,hex:7:31",
        f"{'0' * 24}apikey:AKIA{'A' * 16}": "hex:0:25,assign:24:51,access:31:51",
        "pwd: token=x7Kq9zLw": "assign:5:19",
        None: "",
    }
    make_documents(spark, base_spans).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans.values()
    ]
    assert [row.base_sha256 for row in rows] == digests
    assert rows[3].spans == f"assign:5:19,{HARD_TO_GUESS}:5:19"


def test_sample_data_matches_reference(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        spans = ["%s:%d:%d" % s for s in shapes_by_hand(doc["text"], whole=True)]
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert any(HARD_TO_GUESS in row.spans for row in rows_by_id.values())
