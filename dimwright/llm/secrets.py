"""Secrets in documents, with false alarms removed by a random forest.

Candidates are values assigned to a name such as "password" or "token", however
short, and long runs of the characters that keys are made of.  What tells a secret from a card number, a file name or a hash is learned
from labelled findings: how long the run is, how its characters follow each
other, how much of it ordinary words cover, and what stands around it.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimwright.llm.words import text_bytes, text_slices
from dimwright.session import materialize

#: Bytes of a run that no name is assigned to.  An assigned value needs four.
MIN_LENGTH = 12
#: Labelled findings that the forest is fitted on, at most.
MAX_FINDINGS = 20_000
TREES = 40
NEIGHBOURS = 3

IN_CANDIDATE = np.zeros(256, dtype=bool)
IN_CANDIDATE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *map(ord, "+/_-.=@:")]] = True

#: Words that name a secret beside them, and words that mark an example.
NAMING = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer", re.I)
EXAMPLE = re.compile(r"example|sample|dummy|placeholder|test|your", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
PARTS = re.compile(r"[A-Za-z]+")
#: A value after a naming word, up to its closing quote or the next white space.
ASSIGNMENT = re.compile(
    rb"""(?:pass|pwd|secret|token|key|auth|credential)[\w.-]{0,40}["']?[ \t]{0,4}[=:][ \t]{0,4}(?:(?:bearer|basic)[ ])?"""
    rb"""(?:"([^\s"]{4,})"|'([^\s']{4,})'|([^\s"']{4,}))""",
    re.I,
)
#: What belongs to the sentence around a run, not to the run.
BEFORE_RUN = re.compile(r"(?:[\w.-]*=(?!=*$)|[.:=]|--+)+")
AFTER_RUN = re.compile(r"(?:[.:]|--+)+$")

#: Formats of keys, of text that stands in for one, and of values that may be one.
KEY = r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)$"
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|your[-_]|(.)\1{7}"
HEXADECIMAL = r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]{32,}|[0-9A-F]{32,})$"
RANDOM = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/_=-]{16,}$"
PASSWORD = r"^(?=.*[0-9])(?=.*[A-Za-z])[^/\\]{4,}$"

FEATURES = (
    "length",
    "entropy",
    "class_changes",
    "letter_pairs",
    "digits",
    "capitals",
    "hexadecimal",
    "covered",
    "separators",
    "symbols",
    "assigned",
    "named",
    "example",
    "in_path",
    "spoken_around",
)

CANDIDATES = "doc_id long, start long, secret string, " + ", ".join(f"{f} double" for f in FEATURES)


def candidate_spans(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte spans of long runs of candidate characters that hold a digit or no small letter."""
    inside = IN_CANDIDATE[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[bounds] = True
    cuts = np.flatnonzero(edges)
    starts, ends = cuts[:-1], cuts[1:]
    long = (ends - starts >= MIN_LENGTH) & inside[starts]
    starts, ends = starts[long], ends[long]
    digits = np.append(0, np.cumsum((data >= 0x30) & (data <= 0x39)))
    small = np.append(0, np.cumsum((data >= 0x61) & (data <= 0x7A)))
    telling = (digits[ends] > digits[starts]) | (small[ends] == small[starts])
    return np.stack([starts[telling], ends[telling]], axis=1)


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def assigned_spans(text: bytes, low: int, high: int) -> list[tuple[int, int]]:
    """Spans of the values in ``text[low:high]`` that are assigned to a naming word."""
    spans = []
    for match in ASSIGNMENT.finditer(text, low, high):
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:  # no quotes, so a sentence may go on or end here
            end = start + len(text[start:end].rstrip(b".,;:)]}>"))
        if end - start >= 4:
            spans.append((start, end))
    return spans


def trim_run(found: str) -> tuple[int, int]:
    """Where the value in a run starts and ends, without a name assigned to it and the sentence's own marks."""
    start = BEFORE_RUN.match(found)
    start = start.end() if start else 0
    return start, start + len(AFTER_RUN.sub("", found[start:]))


def describe(found: str, before: str, after: str, words: set[str]) -> list[float]:
    """The features of a candidate."""
    size = max(len(found), 1)
    kinds = [_kind(c) for c in found]
    counts = np.array(list(Counter(found).values()), dtype=float) / size
    near = " ".join(before.split()[-NEIGHBOURS:])
    letters = PARTS.findall(found)
    pairs = sum(a.isalpha() and b.isalpha() for a, b in zip(found, found[1:], strict=False))
    around = [w.strip(".,;:!?") for w in before.split()[-NEIGHBOURS:] + after.split()[:NEIGHBOURS]]
    return [
        len(found),
        float(-(counts * np.log2(counts)).sum()) if found else 0.0,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        pairs / size,
        kinds.count(0) / size,
        kinds.count(2) / size,
        float(bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", found))),
        sum(len(part) for part in letters if part.lower() in words) / size,
        sum(c in "/.@:" for c in found) / size,
        sum(not c.isalnum() for c in found) / size,
        float(bool(ASSIGNED.search(before))),
        float(bool(NAMING.search(near))),
        float(bool(EXAMPLE.search(near) or EXAMPLE.search(found))),
        float("/" in found or "\\" in near or near.endswith("/")),
        sum(w.isalpha() for w in around) / (2 * NEIGHBOURS),
    ]


def candidates(docs: DataFrame, context: int = 120) -> DataFrame:
    """Every candidate in the documents (doc_id, text): doc_id, start (in bytes), secret and its features.

    Whole texts are searched.  The dictionary is each document's own: words
    that it uses elsewhere.  ``context`` is how many bytes beside a candidate
    are looked at for neighbouring words.
    """

    def run(batches):
        for batch in text_slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            runs = candidate_spans(data, bounds)
            firsts = np.searchsorted(runs[:, 0], bounds).tolist()
            text, places, values, features = data.tobytes(), [], [], []
            for row, (low, high) in enumerate(pairwise(bounds.tolist())):
                assigned, at = assigned_spans(text, low, high), 0
                spans = list(assigned)
                for start, end in runs[firsts[row] : firsts[row + 1]].tolist():
                    while at < len(assigned) and assigned[at][1] <= start:
                        at += 1
                    if at == len(assigned) or assigned[at][0] >= end:
                        first, last = trim_run(text[start:end].decode())
                        if last - first >= MIN_LENGTH:
                            spans.append((start + first, start + last))
                if not spans:
                    continue
                words = {w.lower() for w in text[low:high].decode().split() if w.isalpha() and len(w) > 2}
                for start, end in sorted(spans):
                    before = text[max(low, start - context) : start].decode("utf-8", "ignore")
                    after = text[end : min(high, end + context)].decode("utf-8", "ignore")
                    values.append(text[start:end].decode())
                    places.append((row, start - low))
                    features.append(describe(values[-1], before, after, words))
            rows, starts = np.array(places, dtype=np.int64).reshape(-1, 2).T
            columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(starts), pa.array(values, pa.string())]
            columns += [pa.array(c) for c in np.array(features, dtype=float).reshape(-1, len(FEATURES)).T]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "secret", *FEATURES])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, CANDIDATES)


def label_by_format() -> Column:
    """A label for candidates from the format of the value: 1 a secret, 0 a false alarm, null where it does not tell.

    Hexadecimal digits are the format of keys and of hashes alike: only there
    a name with an assignment decides.
    """
    value = F.col("secret")
    assigned = (F.col("named") == 1) & (F.col("assigned") == 1)
    known = F.when(value.rlike(PLACEHOLDER), 0.0).when(value.rlike(KEY), 1.0).when(value.rlike(HEXADECIMAL), assigned.cast("double"))
    return known.when(value.rlike(RANDOM) | (assigned & value.rlike(PASSWORD)), F.lit(None)).otherwise(0.0)


def fit_forest(labelled: DataFrame, max_findings: int = MAX_FINDINGS) -> PipelineModel | None:
    """Fit the forest on candidates with a ``label`` (1: a secret, 0: a false alarm).

    Of more than ``max_findings``, those with the smallest hash of their
    content are used.  Without any there is no model.
    """
    usable = labelled.where("label is not null").orderBy(F.xxhash64("secret", "doc_id"), "start").limit(max_findings)
    usable = materialize(usable, "labelled-findings")
    if usable.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=8, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(usable)


def find_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """The secrets in the documents (doc_id, text): doc_id, start, secret and probability.

    Null and empty texts have none.  A secret that stands in a text twice is
    reported twice, each with its start in bytes; from there on the text reads
    exactly as ``secret``.  A model that has seen no
    secret finds none, nor does a missing one.
    """
    found = candidates(docs)
    if model is None:
        return found.where("false").select("doc_id", "start", "secret", F.lit(0.0).alias("probability"))
    judged = model.transform(found).withColumn("probability", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
    return judged.where(F.col("probability") >= threshold).select("doc_id", "start", "secret", "probability")
