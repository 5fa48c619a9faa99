"""Detect credentials in documents using regex patterns and sensitive variable names.

A vectorised prefilter selects candidate texts and only those are lexed, so plain prose adds little
cost beyond the read. No shuffle is required.
"""

import functools
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wireloom.llm.assignments import URL_PASSWORD, Constant, extract_assigned_constants
from wireloom.llm.frames import make_text_udf

# Finding kind -> (regex, minimum length of its last capture group).
PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL = "literal"

# Name suffix regex -> confidence that the variable holds a secret.
_SENSITIVE_SUFFIXES = {
    r"pass_?(word|wd|phrase)|pwd|secret|credentials?": 1.0,
    r"(api|access|secret|private|auth|signing|encryption|master|account|app)_?key": 1.0,
    r"token|(^|_)(pass|auth|authorization|bearer)": 0.85,
    r"(^|_)key": 0.55,
}
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|secret|credential|key|token|auth|bearer)|AKIA|[0-9a-f]{24}|"
    + URL_PASSWORD
)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAME_QUALIFIERS = {
    "value",
    "string",
    "str",
    "prod",
    "production",
    "live",
    "old",
    "new",
    "plain",
}
_NON_SECRET_PATTERN = re.compile(
    r"""(?ix) [$%<{].* | (.)\1* | .*(example|placeholder|change_?me|redacted|your[_\ -]).*
    | none|null|true|false|password|secret|required | ([.~]*/|\w+://)[\w./-]* | (\S+\s+){3}.*"""
)
_IDENTIFIER = re.compile(r"[A-Za-z_.]+")
_SCHEMA = "findings array<struct<kind string, start long, end long, name string, score double>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the ``findings`` from :func:`find_secrets` for each input row.

    Null or empty texts have no findings, and long texts are not truncated. Null and duplicate ids
    are passed through, other columns are ignored, and empty input returns an empty result.
    """
    scan_udf = make_text_udf(functools.partial(_scan, min_score=min_score), _SCHEMA)
    return docs.select("doc_id", scan_udf("text")["findings"].alias("findings"))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return findings with code point offsets, sorted by start, then kind in ``PATTERNS`` order.

    In addition to pattern matches, a ``LITERAL`` finding is reported for any other literal assigned
    to a sensitive ``name``, directly or through other variables. Its ``score`` is the name's
    sensitivity multiplied by the score of the full value. Secret values are never returned.
    """
    pattern_findings = [
        Finding(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    pattern_findings.sort(key=lambda finding: finding.start)
    starts = [finding.start for finding in pattern_findings]
    max_ends = list(
        accumulate((finding.end for finding in pattern_findings), max, initial=0)
    )
    literal_findings = [
        literal
        for literal in _find_assigned_secrets(text, min_score)
        if literal.end > max_ends[bisect_right(starts, literal.start)]
    ]
    return sorted(
        pattern_findings + literal_findings, key=lambda finding: finding.start
    )


def _scan(column: pa.Array, min_score: float) -> dict:
    candidates = pc.if_else(
        pc.match_substring_regex(column, _PREFILTER_PATTERN), column, ""
    )
    findings = [
        find_secrets(text, min_score) if text else [] for text in candidates.to_pylist()
    ]
    return {"findings": findings}


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    """Yield one finding per secret literal, attributed to its highest-scoring variable name."""
    scored = [
        (sensitivity * _score_secret_value(constant), name, constant)
        for name, constant in extract_assigned_constants(text)
        if (sensitivity := _score_name_sensitivity(name))
    ]
    seen = set()
    for score, name, constant in sorted(scored, key=lambda entry: -entry[0]):
        stack = [constant] if score >= min_score else []
        while stack:
            part = stack.pop()
            if (part.span or part) not in seen:
                seen.add(part.span or part)
                stack.extend(part.parts)
                if part.span and part.value:
                    yield Finding(LITERAL, *part.span, name, score)


def _score_name_sensitivity(name: str) -> float:
    """Score a name by its suffix: ``db_password`` is sensitive, ``password_file`` is not."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    base_name = "_".join(part for part in parts if part not in _NAME_QUALIFIERS)
    scores = (
        score
        for suffix, score in _SENSITIVE_SUFFIXES.items()
        if re.search(f"({suffix})$", base_name)
    )
    return next(scores, 0.0)


def _score_secret_value(constant: Constant) -> float:
    """Score a value from 0.5 to 1 by entropy, or 0 for placeholders, paths, prose and variables."""
    value = constant.value
    if len(value) < 4 or _NON_SECRET_PATTERN.fullmatch(value):
        return 0.0
    if not constant.quoted and _IDENTIFIER.fullmatch(value):
        case_transitions = len(re.findall(r"[a-z][A-Z]", value))
        if case_transitions < max(3, len(value) / 6):
            return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return 0.5 + 0.5 * min(entropy_bits / 80, 1)
