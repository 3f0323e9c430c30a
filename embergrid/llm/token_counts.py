"""Token counts per section or field, from a single encoding of the whole document.

Encoding sections separately would split tokens that cross section boundaries, so the counts would
not add up to the model's input length. Instead, each token's character span is joined to the sections
it overlaps. No shuffle is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm import ragged
from embergrid.llm.batches import apply_kernel, text_of
from embergrid.llm.vocabulary import Vocabulary

ATTRIBUTION_RULES = ("first", "last", "largest")
# A sentence ends after its closing punctuation and trailing whitespace, or at the end of the line.
SENTENCE_PATTERN = r"(?P<sentence>[^.!?\n]+[.!?]*\s*|[.!?]+\s*)"
PARAGRAPH_PATTERN = r"(?P<lead>\A\n*[^\n]+\n*)|(?P<body>[^\n]+\n*)"


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, keeping ``doc_id`` and adding one section per field.

    Null fields are treated as empty.
    """
    start, sections = F.lit(0), []
    for field in fields:
        end = start + F.length(text_of(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(text_of, fields))
    return records.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rule: str = "largest",
    pattern: str | None = None,
) -> DataFrame:
    """Count the tokens of each ``text``, with one row per entry in ``sections`` (``name``, ``start``, ``end``).

    If ``pattern`` is given, its matches are used as sections instead, each named after its last
    matched group.

    Offsets are zero-based code point positions with exclusive ends. Sections are numbered by
    ``start``, with ties in input order, and clipped to the text. Overlaps are assigned to the earlier
    section. A null start or end defaults to the start or end of the text.

    A token that overlaps several sections is assigned to one by ``rule``: the ``first``, the
    ``last``, or the one with the ``largest`` character overlap (the first on a tie). ``n_tokens``
    counts a section's assigned tokens, and ``n_crossing`` those that also overlap another section.
    The sections' ``n_tokens`` and the document's ``unassigned_tokens`` sum to its ``doc_tokens``.

    Null text is treated as empty. A document without sections produces one row with null section
    columns. Null and duplicate ids are preserved. Empty input returns an empty result.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")

    def kernel(texts: pa.Array, sections: pa.Array | None = None) -> list:
        return _count_section_tokens(
            vocabulary,
            rule,
            texts,
            _find_match_spans(pattern, texts) if pattern else sections,
        )

    counts = apply_kernel(
        docs.sparkSession,
        kernel,
        "doc_tokens bigint, unassigned_tokens bigint, sections array<struct<"
        "section_no int, name string, start bigint, end bigint, n_tokens bigint, n_crossing bigint>>",
        text_of(),
        *([] if pattern else [F.col("sections")]),
    )
    return (
        docs.select("doc_id", counts)
        .select("*", F.inline_outer("sections"))
        .drop("sections")
    )


def _find_match_spans(pattern: str, texts: pa.Array) -> pa.Array:
    find_matches = regex.compile(pattern).finditer
    spans = [
        [(match.lastgroup, *match.span()) for match in find_matches(text)]
        for text in texts.to_pylist()
    ]
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )


def _count_section_tokens(
    vocabulary: Vocabulary, rule: str, texts: pa.Array, sections: pa.Array
) -> list:
    """Count tokens per section, concatenating the texts so that one interval join covers the batch."""
    strings = texts.to_pylist()
    doc_offsets = ragged.lengths_to_bounds(list(map(len, strings)))
    ids, token_bounds = vocabulary.encode(strings)
    token_starts, token_ends = _character_spans(vocabulary, ids, "".join(strings))

    spans, section_bounds = ragged.from_arrow(sections)
    doc_idx = ragged.parent_indices(np.diff(section_bounds))
    starts, ends = (
        doc_offsets[doc_idx]
        + np.clip(
            pc.struct_field(spans, field).fill_null(default),
            0,
            np.diff(doc_offsets)[doc_idx],
        )
        for field, default in (("start", 0), ("end", int(doc_offsets[-1])))
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])

    first_tokens = np.searchsorted(token_ends, starts, "right")
    n_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    section_idx = ragged.parent_indices(n_overlapping)
    token_idx = ragged.concat_ranges(first_tokens, n_overlapping)
    is_crossing = np.bincount(token_idx)[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    priority_order = np.lexsort(
        (
            {"first": section_idx, "last": -section_idx, "largest": -overlap}[rule],
            token_idx,
        )
    )
    assigned_sections = section_idx[priority_order][
        np.diff(token_idx[priority_order], prepend=-1) > 0
    ]
    n_crossing = np.bincount(assigned_sections, minlength=len(spans))
    n_tokens = (
        n_overlapping - np.bincount(section_idx, minlength=len(spans)) + n_crossing
    )

    columns = {
        "section_no": (np.arange(len(spans)) - section_bounds[doc_idx]).astype(
            np.int32
        ),
        "name": pc.struct_field(spans, "name").take(order),
        "start": starts - doc_offsets[doc_idx],
        "end": ends - doc_offsets[doc_idx],
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
    }
    doc_tokens = np.diff(token_bounds)
    section_counts = ragged.to_arrow(
        pa.record_batch(columns).to_struct_array(), section_bounds
    )
    return [
        doc_tokens,
        doc_tokens - ragged.segment_sums(n_tokens, section_bounds),
        section_counts,
    ]


def _character_spans(
    vocabulary: Vocabulary, ids: np.ndarray, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end in characters. Tokens may share a multi-byte character."""
    byte_bounds = ragged.lengths_to_bounds(
        pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()[ids]
    )
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return cumulative_chars[byte_bounds[:-1]] - 1, cumulative_chars[byte_bounds[1:] - 1]
