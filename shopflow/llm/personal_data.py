"""Find personal data: by patterns with checks, and by a tagger that learned from marked sentences.

Patterns find e-mail and IP addresses, card numbers that pass the Luhn check,
and international phone numbers. The tagger adds what has no fixed form:
access keys, bank accounts, local phone numbers and identity numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopflow.llm.word_tagger import Tagger, fit_tagger, shape_words
from shopflow.llm.words import text_slices

Span = tuple[int, int, str]

KINDS = ("email", "ip", "card", "phone")
MAX_SENTENCES = 10_000
_SLICE_BYTES = 1 << 20

# Each pattern is tried once from each place where a match can begin, so that long runs of letters or digits take no longer.
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LAST_OTHER = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
COLUMNS = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        before = text[free:at]
        # The part before the sign reaches back to the last character that it can't hold.
        tail = before[::-1]
        other = _LAST_OTHER.search(tail)
        start = at - (other.start() if other else len(tail))
        free = at + 1
        if domain and start < at:
            free = domain.end()
            yield start, free, "email"
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the patterns find, as start, end and kind, by start and then in the order of ``KINDS``.

    Of each kind the leftmost matches count that don't overlap; one that fails its check is dropped.
    """
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.groups()]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((*match.span(), "ip"))
    for match in _DIGIT_GROUPS.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NO_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        found += [(*match.span(), "phone") for match in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", match[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _pieces(text: str, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, str]]:
    """A long text cut after line breaks, or else after spaces, or else anywhere; and where each piece starts."""
    start = 0
    while len(text) - start > limit:
        cut = max(text.rfind("\n", start, start + limit), -1) + 1 or text.rfind(" ", start, start + limit) + 1 or start + limit
        yield start, text[start:cut]
        start = cut
    yield start, text[start:]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text. The texts are tagged together, each on lines of its own."""
    found: list[list[Span]] = [[] for _ in texts]
    pieces = [(i, start, piece) for i, text in enumerate(texts) for start, piece in _pieces(text)]
    sizes = np.array([len(piece) + 1 for _, _, piece in pieces])
    groups = np.cumsum(sizes) // (_SLICE_BYTES + 1)
    for group in np.unique(groups):
        held = np.flatnonzero(groups == group)
        begins = np.cumsum(sizes[held]) - sizes[held]
        words = shape_words("\n".join(pieces[i][2] for i in held))
        tags = tagger.tags(words)
        marked = np.flatnonzero(tags)
        if not len(marked):
            continue
        fresh = np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(tags[marked]) != 0) | (np.diff(words.lines[marked]) > 0)])
        first, last = marked[fresh], marked[np.append(np.flatnonzero(fresh)[1:], len(marked)) - 1]
        owner = np.searchsorted(begins, words.starts[first], side="right") - 1
        for piece, a, b, tag in zip(owner, words.starts[first], words.ends[last], tags[first]):
            i, start, _ = pieces[held[piece]]
            shift = start - int(begins[piece])
            found[i].append((int(a) + shift, int(b) + shift, tagger.kinds[tag - 1]))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _all_spans(base: list[Span], tagged: list[Span]) -> list[Span]:
    """Both, by start and then kind; a tagged span that overlaps one of the patterns' is left out."""
    kept, reach, i = [], 0, 0
    for span in tagged:
        while i < len(base) and base[i][0] < span[1]:
            reach = max(reach, base[i][1])
            i += 1
        if reach <= span[0]:
            kept.append(span)
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(base + kept, key=lambda span: (span[0], order.get(span[2], len(order)), span[2]))


def fit_personal_data(sentences: DataFrame, max_sentences: int = MAX_SENTENCES) -> Tagger:
    """Train the tagger on a small table of text and spans (kind, start, end in code points).

    Rows with a null text teach nothing, a null span list marks nothing, and an
    empty table gives a tagger that finds nothing. At most ``max_sentences`` rows
    are used, the first by their text.
    """
    rows = sentences.where("text IS NOT NULL").select("text", "spans").orderBy("text", "spans").limit(max_sentences).collect()
    return fit_tagger([(row["text"], [tuple(span) for span in row["spans"] or []]) for row in rows])


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Where personal data lies in each document.

    Columns: doc_id; n_email, n_ip, n_card and n_phone, the number of spans of
    these kinds; base_sha256 of the list of the spans that patterns find; and spans,
    the list of all. A list names kind:start:end of each span by start, in code
    points, the end exclusive. A null text counts as empty and has no spans. Every row
    is listed, repeated ones too; columns other than doc_id and text are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {COLUMNS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=_SLICE_BYTES):
                texts = [text or "" for text in part.column("text").to_pylist()]
                rows = []
                for text, tagged in zip(texts, tagged_spans(texts, tagger)):
                    base = base_spans(text)
                    counts = [sum(span[2] == kind for span in base) for kind in KINDS]
                    rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(_all_spans(base, tagged))))
                columns = [pa.array(column) for column in zip(*rows)]
                yield pa.record_batch([part.column("doc_id"), *columns], [column.split()[0] for column in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
