"""Readers for public byte-level BPE vocabularies. The files are only opened on the driver."""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

# Vocabulary files encode each byte as a printable character: visible Latin-1 characters map to
# themselves, and all other bytes map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class MergeList(NamedTuple):
    """The contents of a ``tokenizers`` file. Tokens are encoded with :data:`BYTE_TO_UNICODE`."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special_ids: dict[str, int]


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def bytes_to_token_string(piece: bytes) -> str:
    """Convert bytes to their vocabulary file representation, one character per byte."""
    return piece.decode("latin-1").translate(BYTE_TO_UNICODE)


def read_merge_list(path: str) -> MergeList:
    """Read a plain byte-level BPE tokenizer from JSON, raising ``ValueError`` for other types."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option] for token in added_tokens for option in _TOKEN_OPTIONS
        )
        and all(
            chr(code_point) in model["vocab"] for code_point in BYTE_TO_UNICODE.values()
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return MergeList(
        model["vocab"],
        merges,
        {token["content"]: token["id"] for token in added_tokens},
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    rows = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}
