"""Pre-tokenisation: split text into the pieces that byte-level BPE encodes independently."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The pattern that the rank files were trained with: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Ranges of letters and digits added after Unicode 16.0, the version that tiktoken uses for splitting.
_POST_UNICODE_16_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\uffff"


def split_pieces(texts: pa.Array, pattern: str) -> list[list[str]]:
    """Split each text into matches of ``pattern``, which must cover every character.

    Letters and digits newer than Unicode 16.0 are treated as symbols, even if ``regex`` supports them.
    """
    find_all = regex.compile(pattern).findall
    strings = texts.to_pylist()
    pieces = list(map(find_all, strings))
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _POST_UNICODE_16_CHARACTERS)
    ):
        lengths = map(
            len,
            find_all(regex.sub(_POST_UNICODE_16_CHARACTERS, _UNASSIGNED, strings[row])),
        )
        pieces[row] = [
            strings[row][start:end]
            for start, end in pairwise(accumulate(lengths, initial=0))
        ]
    return pieces
