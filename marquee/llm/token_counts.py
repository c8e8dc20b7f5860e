"""Tokens of each field and section of a document, from one encoding of the whole.

Encoding sections one by one gives other tokens than training sees.  So the
document is encoded once, every token keeps its span of characters, and the
spans are joined to the sections they lie in.  A token that crosses a
boundary goes where ``rule`` says.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_lists

#: How these vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space longer than this is encoded by itself; the pattern would need a stack as deep as the run.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
VOCABULARY = "byte_bpe_50k.tiktoken"
RULES = ("first", "last")


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text, whatever runs of white space it has.

    The pattern takes all of a run but its last character as one piece, or the
    whole run at the end of the text, so cutting there changes no token.
    """
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[at:run.start()])
        tokens += encoder._encode_single_piece(text[run.start():end])
        at = end
    return tokens + encoder.encode_ordinary(text[at:])


def section_tokens(fields: list[bytes | None], vocabulary: bytes, rule: str) -> tuple[np.ndarray, ...]:
    """(field, section, start, end, tokens) of every line of every field; offsets count characters of the field."""
    encoder, sizes = _encoder(vocabulary)
    lines = [(i, j, line) for i, text in enumerate(fields) if text is not None
             for j, line in enumerate(text.split(b"\n"))]
    if not lines:
        return tuple(np.zeros((5, 0), np.int64))
    whole = b"\n".join(line for _, _, line in lines)
    lengths = np.array([len(line) + 1 for _, _, line in lines])   # a line's break belongs to it
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(sizes[np.array(encode(encoder, whole.decode()), np.int64)])
    decides = ends - 1 if rule == "last" else np.concatenate([[0], ends])[:-1]
    tokens = np.bincount(np.searchsorted(starts, decides, "right") - 1, minlength=len(lines))
    characters = np.cumsum(np.append(0, (np.frombuffer(whole, np.uint8) & 0xC0) != 0x80))
    field, section = np.array([(i, j) for i, j, _ in lines]).T
    first, last = characters[starts], characters[starts + lengths - 1]
    offset = first[np.searchsorted(field, field)]
    return field, section, first - offset, last - offset, tokens


def count_tokens(docs: DataFrame, fields: tuple[str, ...], id_col: str = "doc_id", rule: str = "first",
                 vocabulary: str | None = None) -> DataFrame:
    """(id_col, field, section, start, end, tokens) for every line of every text field.

    The fields of a row, a line break between them, are encoded as one text,
    and the counts of a row add up to its tokens.  A token over a boundary
    counts for the section of its ``first`` or ``last`` byte.  An empty field
    has one empty section, a null field none.  ``vocabulary`` is the path of a rank file
    that the driver can read; by default it is looked up in the folder that
    TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    rows = docs.select(id_col, F.array(*fields).alias("fields"))
    counts = map_lists(rows, id_col, "fields", lambda texts: section_tokens(texts, ranks, rule),
                       "field_number int, section int, start long, end long, tokens long")
    return counts.select(id_col, F.element_at(F.array(*map(F.lit, fields)), F.col("field_number") + 1).alias("field"),
                         "section", "start", "end", "tokens")
