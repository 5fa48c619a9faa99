"""Text statistics used by the quality rules and the quality classifier.

Words are split on ASCII whitespace and lines on line feeds. Lines without words are not counted.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wireloom.llm.arrays import (
    CHARACTER_START,
    NOT_WHITE_SPACE,
    WHITE_SPACE,
    Spans,
    TextBuffer,
    byte_class,
    mix64,
)

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words inside a run of three that occurs more than once",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_letter_words": "words with a letter; all that is not ASCII counts as one",
    "n_sentence_ends": "words that end in . ! or ?",
    "n_upper": "characters A to Z",
    "n_lower": "characters a to z",
    "n_digits": "characters 0 to 9",
    "n_punctuation": "ASCII punctuation marks",
    "n_garbled": "control characters and replacement characters",
    "n_lines": "lines",
    "n_dup_line_words": "words in lines that equal an earlier line",
    "n_closed_lines": "lines that end like a sentence",
    "n_bullet_lines": "lines that start with - * or +",
    "n_ellipsis_lines": "lines that end in three dots",
}

_COUNTED_BYTES = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_upper": byte_class(string.ascii_uppercase.encode()),
    "n_lower": byte_class(string.ascii_lowercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_punctuation": byte_class(string.punctuation.encode()),
}
_CONTROLS = byte_class(set(range(32)) - set(WHITE_SPACE))
_LETTERS = byte_class([*string.ascii_letters.encode(), *range(128, 256)])


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASUREMENTS`` for each text."""
    texts = TextBuffer(column)
    non_whitespace = texts.mask(NOT_WHITE_SPACE)
    words = texts.runs(non_whitespace)
    replacement_counts = pc.count_substring(column, "�").to_numpy()
    return {
        **{
            name: texts.count(texts.mask(table))
            for name, table in _COUNTED_BYTES.items()
        },
        "word_chars": texts.count(non_whitespace & texts.mask(CHARACTER_START)),
        "n_garbled": texts.count(texts.mask(_CONTROLS)) + replacement_counts,
        **_measure_words(texts, words),
        **_measure_lines(texts, words),
    }


def _measure_words(texts: TextBuffer, words: Spans) -> dict[str, np.ndarray]:
    hashes = texts.hashes(words)
    text_ids = words.owners
    frequencies, is_duplicate = _count_occurrences(hashes, text_ids)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_ids, frequencies)

    starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigram_hashes = (
        mix64(mix64(hashes[starts]) + hashes[starts + 1]) + hashes[starts + 2]
    )
    repeated_starts = starts[
        _count_occurrences(trigram_hashes, text_ids[starts])[0] > 1
    ]
    in_repeated_trigram = np.zeros(len(text_ids), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True

    has_letter = np.logical_or.reduceat(texts.mask(_LETTERS), words.starts)
    return {
        "n_words": texts.total(text_ids),
        "n_repeat_words": texts.total(text_ids[in_repeated_trigram]),
        "n_distinct_words": texts.total(text_ids[~is_duplicate]),
        "n_top_word": max_frequencies,
        "n_letter_words": texts.total(text_ids[has_letter]),
        "n_sentence_ends": texts.total(
            text_ids[np.isin(texts.data[words.ends - 1], list(b".!?"))]
        ),
    }


def _measure_lines(texts: TextBuffer, words: Spans) -> dict[str, np.ndarray]:
    line_ends = np.flatnonzero(texts.data == ord("\n"))
    cumulative_words = np.searchsorted(words.starts, line_ends)
    word_counts = np.diff(cumulative_words, prepend=0)
    has_words = word_counts > 0
    lines = texts.spans(
        np.append(0, line_ends[:-1] + 1)[has_words], line_ends[has_words]
    )
    _, is_duplicate = _count_occurrences(texts.hashes(lines), lines.owners)

    first_pos = words.starts[(cumulative_words - word_counts)[has_words]]
    last_pos = words.ends[cumulative_words[has_words] - 1] - 1
    has_ellipsis = (
        texts.data.take(last_pos[:, None] - np.arange(3), mode="wrap") == ord(".")
    ).all(axis=1)
    return {
        "n_lines": texts.total(lines.owners),
        "n_dup_lines": texts.total(lines.owners[is_duplicate]),
        "n_dup_line_words": texts.total(
            lines.owners, word_counts[has_words] * is_duplicate
        ),
        "n_closed_lines": texts.total(
            lines.owners[np.isin(texts.data[last_pos], list(b".!?\"'"))]
        ),
        "n_bullet_lines": texts.total(
            lines.owners[np.isin(texts.data[first_pos], list(b"-*+"))]
        ),
        "n_ellipsis_lines": texts.total(lines.owners[has_ellipsis]),
    }


def _count_occurrences(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's frequency in its text, and a mask flagging all but one occurrence."""
    _, inverse, counts = np.unique(
        hashes + mix64(text_ids), return_inverse=True, return_counts=True
    )
    representatives = np.zeros(len(counts), np.int64)
    representatives[inverse] = np.arange(len(inverse))
    return counts[inverse], representatives[inverse] != np.arange(len(inverse))
