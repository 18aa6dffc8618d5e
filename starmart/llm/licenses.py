"""Detect license statements in texts by ordered signature rules.

The rules stand in license_rules.txt, in order of priority. Each names a keyword;
a rule runs only over texts that hold its keyword, so most texts meet few of the
expressions. Where detections overlap, one contained in another gives way, and of
two over the same words the rule with the higher priority stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import ALPHANUMERIC, pieces, split

#: What stands between words, as bytes of lower-cased UTF-8.
GAP = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
WORD_BYTE = r"[0-9a-z\x80-\xff]"
#: Phrases that count wherever their words follow each other, whatever else is detected there.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]  # its words; a text that lacks one can't match
    pattern: re.Pattern


def _pattern(words: str) -> re.Pattern:
    words = words.replace(" ?", f"(?:{GAP})?").replace(" ", GAP)
    return re.compile(f"(?<!{WORD_BYTE})(?:{words})(?!{WORD_BYTE})".encode("latin-1"), re.DOTALL)


def load_rules() -> list[Rule]:
    """The signature rules in order of priority."""
    lines = Path(__file__).with_name("license_rules.txt").read_text(encoding="utf-8").splitlines()
    rows = [line.split("; ", 2) for line in lines if line and not line.startswith("#")]
    return [Rule(label, tuple(keyword.encode().split()), _pattern(words)) for label, keyword, words in rows]


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, str]]:
    """Start, end and label of the detections that stand, in a lower-cased text."""
    present = {k: k in text for k in {k for rule in rules for k in rule.keywords}}
    found = [(m.start(), m.end(), priority) for priority, rule in enumerate(rules) if all(present[k] for k in rule.keywords)
             for m in rule.pattern.finditer(text)]
    kept, reach = [], 0
    for start, end, priority in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        if end > reach:  # else an earlier one contains it
            kept.append((start, end, rules[priority].label))
            reach = end
    return kept


def _scan(rules: list[tuple[str, tuple[bytes, ...], bytes]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = [Rule(label, keywords, re.compile(pattern, re.DOTALL)) for label, keywords, pattern in rules]
        base = [(tuple(p.encode().split()), _pattern(p), label) for p, label in BASE_PHRASES.items()]
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                starts, _, first = split(data, offsets, ALPHANUMERIC)
                whole = data.tobytes().lower()
                out = []
                for i in range(end - row):
                    text = whole[offsets[i] : offsets[i + 1]]
                    places = sorted((m.start(), label) for words, pattern, label in base if all(w in text for w in words) for m in pattern.finditer(text))
                    at = np.searchsorted(starts, [offsets[i] + p for p, _ in places]) - first[i]
                    found = detect(text, signatures)
                    base_labels = {label for _, label in places}
                    labels = base_labels | {label for _, _, label in found}
                    covered = sum(b - a for a, b, _ in found)
                    score = 1 - 0.5 ** (1 + covered / 20) if labels else 0.0
                    out.append((int(first[i + 1] - first[i]), len(places), int(at[0]) if places else None, int(at[-1]) if places else None,
                                ",".join(sorted(base_labels)), ",".join(sorted(labels)), score,
                                [{"label": label, "text": text[a:b].decode(errors="replace")} for a, b, label in found]))
                names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("text", pa.string())]))]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns], ["doc_id", *names])
    return run


def find_licenses(documents: DataFrame) -> DataFrame:
    """License statements in each document's text.

    Reads doc_id and text; other columns are ignored. Returns n_words; n_base, first_word,
    last_word and base_labels for the base phrases (number of places, the least and the
    greatest word they start at, counted from 0, else null; their labels); labels, with those
    of the signature rules; score, from 0 (none) towards 1 the more text states a license; and
    detections, the statements themselves. Words are runs of letters and digits, A-Z in lower
    case. A null or empty text has no words and no labels. Each row stands for itself.
    """
    rules = [(r.label, r.keywords, r.pattern.pattern) for r in load_rules()]
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(_scan(rules), "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                            "labels string, score double, detections array<struct<label: string, text: string>>")
