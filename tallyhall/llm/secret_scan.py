"""Detect and mask credentials in text.

Three fixed patterns detect secrets with known formats. In addition, any value in a credential
context is scored by `guess_cost`. Hard-to-guess values are treated as real secrets, while
placeholders and ordinary words such as `changeme` or `required` are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, length, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.llm.arrays import split_text_batches
from tallyhall.llm.guess_cost import (
    COMMON_WORDS,
    MAX_WORD_CHARS,
    find_min_cost_segmentation,
)
from tallyhall.llm.tables import select_id_and_text
from tallyhall.sources.scratch import materialize

# Known secret formats, as kind -> (regex, minimum secret length). The last capture group of each
# regex is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

HARD_TO_GUESS = "hard_to_guess"

# Credential keywords in English, German, French and Spanish.
_CREDENTIAL_KEYWORDS = """pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|kennwort|mot de passe|\
contraseña|(?:api|access|secret|private|license)[_-]?key"""

# Contexts in which credentials appear. The matching capture group is the candidate value.
_CONTEXT_PATTERNS = (
    rf"""(?i)(?:{_CREDENTIAL_KEYWORDS})["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*| (?:is|ist|est|es):? )"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.]))""",
    rf"""(?i)--(?:{_CREDENTIAL_KEYWORDS}) +([^\s"']+)""",
    r"(?i)(?:bearer|authorization: *basic) +([a-z0-9+/_.=~-]+)",
    r"://[^\s/:@]*:([^\s/@]+)@",
)

_WORD_BREAK = r"[\s.,;!?]+"

_SCHEMA = """
    doc_id bigint,
    findings array<struct<
        kind: string, start: bigint, end: bigint, log10_guesses: double, patterns: string,
        match_start: bigint>>,
    masked_text string"""


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_log10_guesses: float = 8.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return each row's `doc_id`, `findings` and `masked_text` (null if there are no findings).

    A finding has a `kind` (a `SECRET_PATTERNS` key or `HARD_TO_GUESS`) and the secret's `start` and
    exclusive `end` as zero-based code point offsets. Hard-to-guess values also have their guess cost
    and the `patterns` of their minimum-cost segmentation. `match_start` is the start of the full
    match: the credential name for an assignment, otherwise `start`. Findings are sorted by start,
    then kind, and may overlap. `words`, most frequent first, extends the `COMMON_WORDS` dictionary.

    Null or empty text has no findings. Every row is scanned independently, including duplicates and
    rows with a null id. Empty input returns no rows, and other columns are ignored.
    """
    ranks = {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)
    }
    schema = StructType.fromDDL(_SCHEMA)
    scan = partial(
        _scan,
        ranks=ranks,
        min_cost=min_log10_guesses,
        mask=mask,
        schema=to_arrow_schema(schema),
    )
    return select_id_and_text(docs).mapInArrow(scan, schema)


def get_frequent_words(docs: DataFrame, count: int = 30_000) -> list[str]:
    """Return the corpus's `count` most frequent lowercased words, as a guess-cost dictionary.

    To keep secrets out of the dictionary, a word must occur at least ten times in texts where it
    never appears in a credential context. Duplicates of a leak therefore don't increase its count.
    """
    texts = select_id_and_text(docs).mapInArrow(_strip_credentials, "text string")
    words = texts.select(explode(F.split(lower("text"), _WORD_BREAK)).alias("word"))
    word_counts = words.groupBy("word").count().where("count >= 10")
    eligible = word_counts.where(col("word").rlike(rf"^\p{{L}}{{3,{MAX_WORD_CHARS}}}$"))
    eligible = materialize(
        eligible.withColumn("magnitude", length(F.bin("count"))), "word-counts"
    )
    # Find a frequency cutoff first, so that each task doesn't send its full local top-k.
    histogram = dict(eligible.groupBy("magnitude").count().collect())
    cutoffs = (
        m
        for m in histogram
        if sum(n for bucket, n in histogram.items() if bucket >= m) >= count
    )
    frequent = eligible.where(col("magnitude") >= max(cutoffs, default=0))
    return [
        row.word
        for row in frequent.orderBy(desc("count"), "word").limit(count).collect()
    ]


def _scan(
    batches: Iterator[pa.RecordBatch],
    ranks: Mapping[str, int],
    min_cost: float,
    mask: str,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        texts = batch["text"]
        findings = [[] for _ in range(len(texts))]
        for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
            for row, match in _iter_regex_matches(texts, pattern):
                start, end = match.span(match.lastindex)
                if end - start >= min_chars:
                    findings[row].append((kind, start, end, None, None, match.start()))
        for row, start, value in _find_credential_candidates(texts):
            cost, parts = find_min_cost_segmentation(value, ranks)
            if cost >= min_cost:
                patterns = "+".join(part.pattern for part in parts)
                end = start + len(value)
                findings[row].append((HARD_TO_GUESS, start, end, cost, patterns, start))
        findings = [
            sorted(row_findings, key=lambda finding: finding[1])
            for row_findings in findings
        ]
        masked = [
            _mask_findings(text.as_py(), row_findings, mask) if row_findings else None
            for text, row_findings in zip(texts, findings)
        ]
        yield pa.record_batch([batch["doc_id"], findings, masked], schema=schema)


def _strip_credentials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove from each text all occurrences of the words in its credential candidates."""
    split = re.compile(_WORD_BREAK, re.ASCII).split
    for batch in split_text_batches(batches):
        candidate_words = defaultdict(set)
        for row, _, value in _find_credential_candidates(batch["text"]):
            candidate_words[row].update(map(str.lower, split(value)))
        texts = batch["text"].to_pylist()
        for row, words in candidate_words.items():
            texts[row] = " ".join(
                word for word in split(texts[row]) if word.lower() not in words
            )
        yield pa.record_batch({"text": pa.array(texts, pa.string())})


def _find_credential_candidates(texts: pa.Array) -> list[tuple[int, int, str]]:
    """Return sorted (row index, start, value) tuples for the values in credential contexts."""
    matches = (
        match
        for pattern in _CONTEXT_PATTERNS
        for match in _iter_regex_matches(texts, pattern)
    )
    return sorted({(row, m.start(m.lastindex), m[m.lastindex]) for row, m in matches})


def _iter_regex_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, using Arrow to prefilter the rows."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _mask_findings(text: str, findings: Sequence[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
