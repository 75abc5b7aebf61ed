"""Token ids of whole Arrow batches from a byte-level BPE tokenizer.

Such a tokenizer splits a text into words before it merges, and a word takes the one space
before it along. So the ids of a text are the ids of its space-separated pieces in a row. Each
distinct piece of a batch is encoded once, which is several times faster than encoding every
text. Texts in which a space meets other white space or the end are encoded whole, and so are those that
hold the string of a special token, which becomes that token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.text import ragged

_MEETS_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
_PIECES_AT_ONCE = 500


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _load(content: str):
    """The tokenizer, for each id whether its token begins with a space, and which texts to encode whole."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
    added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, spaced, "|".join([_MEETS_SPACE, *added])


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the workers, which may not see ``path``."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _ids(tokenizer, texts: Iterable[str]) -> list[np.ndarray]:
    """The ids of each text. An encoding takes many times the memory of its ids, so only one exists at a time."""
    return [np.array(tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.uint32) for x in texts]


def _encode_each(tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = _ids(tokenizer, (x.as_py() for x in texts))
    at = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids])))


def _encode_pieces(tokenizer, spaced: np.ndarray, pieces: pa.Array) -> pa.ListArray:
    """The ids of each piece with a space before it.

    Many pieces are encoded as one text; the tokens that begin with a space tell them apart.
    """
    some = (pieces[at : at + _PIECES_AT_ONCE].to_pylist() for at in range(0, len(pieces), _PIECES_AT_ONCE))
    ids = np.concatenate([np.zeros(0, np.uint32), *_ids(tokenizer, (" " + " ".join(x) for x in some))])
    starts = np.flatnonzero(spaced[ids])
    if len(starts) != len(pieces):
        return _encode_each(tokenizer, pc.binary_join_element_wise("", pieces, " "))
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids))


def encode(content: str, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in a row and the offsets of each text's ids.

    NULL counts as empty. ``end_id`` is added after the ids of each text.
    """
    tokenizer, spaced, alone = _load(content)
    texts = texts.fill_null("")
    whole = pc.match_substring_regex(texts, alone)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = np.asarray(split.offsets).astype(np.int64)
    first = offsets[:-1] - offsets[0]
    coded = split.flatten().dictionary_encode()
    which = np.array(coded.indices)

    # A text's first piece has no space before it; for texts encoded whole it is the text.
    heads = pc.if_else(whole, texts, coded.take(pa.array(first)).dictionary_decode()).dictionary_encode()
    which[first] = len(coded.dictionary) + np.asarray(heads.indices)
    # An empty piece only ever comes first, so what stands for it here is not used.
    pieces = pc.if_else(pc.equal(coded.dictionary, ""), "-", coded.dictionary)
    ids = [_encode_pieces(tokenizer, spaced, pieces), _encode_each(tokenizer, heads.dictionary)]
    if end_id is not None:
        ids.append(pa.array([[end_id]], pa.list_(pa.uint32())))
        which = np.insert(which, first + np.diff(offsets), len(pieces) + len(heads.dictionary))
        offsets = offsets + np.arange(len(offsets))
    taken = pa.concat_arrays(ids).take(pa.array(which))
    at = np.asarray(taken.offsets).astype(np.int64)
    return np.asarray(taken.flatten()), at[offsets - offsets[0]] - at[0]
