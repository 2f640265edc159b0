"""Words of a text as 64-bit hashes, the common ground of the text-matching operators."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the whole text, A-Z taken as a-z; words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
