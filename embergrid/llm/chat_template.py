"""Chat template for encoding turns as token ids with a loss mask, and decoding them."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from embergrid.llm import ragged
from embergrid.llm.vocabulary import Vocabulary, spell


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three markers are special tokens that take the first ids after the vocabulary. Input text
    cannot produce those ids, since roles and texts are encoded separately. The ``guarded`` strings
    are control strings of other tools and are escaped like the markers, so that the decoded text is
    also safe to pass downstream.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    guarded: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.guarded)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special token strings, in id order."""
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _openers(self) -> str:
        """A regex matching the first character of a control string, ignoring embedded backslashes."""
        backslashes = r"\\*"
        return "|".join(
            f"{re.escape(first)}(?={backslashes}{backslashes.join(map(re.escape, rest))})"
            for first, *rest in (*self.markers, *self.guarded)
        )

    def escape(self, text: str) -> str:
        r"""Insert a backslash into each control string, as in ``<\/s>``, even if already escaped."""
        return re.sub(self._openers, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(rf"({self._openers})\\", r"\1", text)

    def assemble(self, vocabulary: Vocabulary, chats: pa.Array) -> list[pa.Array]:
        """Encode each list of turns as token ids and a loss mask."""
        turns, chat_bounds = ragged.from_arrow(chats)
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        content_ids, bounds = vocabulary.encode(
            [self.escape(segment) for turn in zip(roles, texts) for segment in turn]
        )

        # Each preceding turn shifts the offsets by its three marker tokens.
        turn_bounds = bounds[::2] + 3 * np.arange(len(turns) + 1)
        text_starts = turn_bounds[:-1] + np.diff(bounds)[::2] + 1
        turn_ends = turn_bounds[1:] - 1
        ids = np.full(turn_bounds[-1], -1, np.int32)
        for marker_index, positions in enumerate(
            (turn_bounds[:-1], text_starts, turn_ends)
        ):
            ids[positions] = len(vocabulary) + marker_index
        ids[ids < 0] = content_ids

        is_trained = np.array([role in self.trained_roles for role in roles], bool)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_starts[is_trained] + 1] += 1
        mask_deltas[turn_ends[is_trained]] -= 1
        return [
            ragged.to_arrow(values, turn_bounds[chat_bounds])
            for values in (ids, mask_deltas.cumsum() > 0)
        ]

    def take_apart(self, tokens: pa.Array, examples: pa.Array) -> list:
        """Decode ids and loss masks into turns, the text selected by the mask and the text with markers."""
        flat_ids, bounds = ragged.from_arrow(examples.field("input_ids"))
        ids = flat_ids.to_numpy()
        all_tokens = pa.concat_arrays([tokens, pa.array(self.markers, pa.binary())])

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> list[str]:
            lengths = ends - starts
            decoded = spell(
                all_tokens,
                ids[ragged.concat_ranges(starts, lengths)],
                ragged.lengths_to_bounds(lengths),
            )
            return [
                self.unescape(text) for text in decoded.cast(pa.string()).to_pylist()
            ]

        turn_starts, text_starts, turn_ends = (
            np.flatnonzero(ids == len(tokens) + i) for i in range(3)
        )
        roles = decode_spans(turn_starts + 1, text_starts)
        texts = decode_spans(text_starts + 1, turn_ends)
        turns = pa.array(
            zip(roles, texts), pa.struct({"role": pa.string(), "text": pa.string()})
        )
        loss_starts, loss_ends = ragged.find_true_runs(
            np.asarray(examples.field("loss_mask").flatten())
        )
        loss_texts = decode_spans(loss_starts, loss_ends)
        return [
            ragged.to_arrow(turns, np.searchsorted(turn_starts, bounds)),
            [
                "".join(loss_texts[start:end])
                for start, end in pairwise(np.searchsorted(loss_starts, bounds))
            ],
            spell(all_tokens, ids, bounds).cast(pa.string()),
        ]
