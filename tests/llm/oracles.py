"""Reference implementations of the corpus operators, using tokenizer libraries and brute-force Python."""

import base64
import re
from collections import Counter
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from formtally.llm.vocabulary import SPLIT_PATTERN
from tests.llm.support import BPE_RANKS_PATH, TOKENIZER_JSON_PATH, sort_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def load_reference_encoder(path: str):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


library_ids = load_reference_encoder(BPE_RANKS_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_JSON_PATH)


def reference_token_count(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False))


def reference_base_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (name, *match.span())
        for name, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    hash_counts = Counter(
        hash(text[n : n + window])
        for text in texts
        for n in range(len(text) - window + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for n in range(len(text) - window + 1):
            if hash_counts[hash(text[n : n + window])] > 1:
                mask[n : n + window] = b"x" * window
        remaining = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        results.append(
            (row[0], [run.span() for run in re.finditer(b"x+", mask)], remaining)
        )
    return sort_rows(results)


def shares_passage(texts: list[str | None], window: int) -> list[bool]:
    word_lists = [(text or "").encode().split() for text in texts]
    ngram_sets = [
        {tuple(words[n : n + window]) for n in range(len(words) - window + 1)}
        for words in word_lists
    ]
    doc_frequency = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets]
