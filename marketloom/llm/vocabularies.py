"""Load tokenizer files and count tokens with the matching library."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from marketloom.llm.arrays import from_byte_buffer, lengths_to_offsets, to_byte_buffer
from marketloom.llm.memo import Memo

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TokenizerFile:
    """A serialised tokenizer. It is sent to tasks, so executors do not need access to the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "TokenizerFile":
        """Read `filename` from `directory` (default: the `TOKENIZER_DIR` environment variable)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"Expected a {' or '.join(LIBRARIES)} file: {path}")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a digest of the file content and the library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)} "
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a per-text token counter that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _lengths(
                model.encode(texts.to_pylist(), num_threads=1)
            )

        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_tokens(texts: pa.Array) -> np.ndarray:
            strings = texts.to_numpy(zero_copy_only=False).tolist()
            return _lengths(
                tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            )

        return (
            _make_per_word_counter(Memo(count_tokens))
            if _splits_at_spaces(json.loads(self.content))
            else count_tokens
        )


def _lengths(encodings: list) -> np.ndarray:
    return np.fromiter(map(len, encodings), np.int64, len(encodings))


def _splits_at_spaces(config: dict) -> bool:
    """Return whether a space after a non-whitespace character always starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


def _make_per_word_counter(counter: TokenCounter) -> TokenCounter:
    """Build a counter that sums per-word token counts, encoding each distinct word only once."""

    def count_tokens(texts: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(texts)
        space_offsets = np.flatnonzero(data[2:] == 0x20) + 2
        last_byte = data[space_offsets - 1]
        lead_byte = data[space_offsets - 2]
        # Visible ASCII and U+00C0 to U+07FF contain no whitespace.
        follows_visible = ((last_byte > 0x20) & (last_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[space_offsets[follows_visible]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries, pa.string()).dictionary_encode()
        token_offsets = lengths_to_offsets(
            counter(words.dictionary)[words.indices.to_numpy()].astype(np.int64)
        )
        return np.diff(token_offsets[np.searchsorted(boundaries, offsets)])

    return count_tokens
