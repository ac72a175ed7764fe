"""Tokenization, feature extraction and token labelling for the toxicity tagger."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from cytoloom.llm.words import Words, to_code_point_offsets, mix64, encode_utf8

_TOKEN_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F in UTF-8: spaces, quotes, dashes and other punctuation.
_WIDE_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.")
_STEM_BYTES = (4, 5, 6, 7)

# A cue must be at least _MIN_RATE_RATIO times as frequent in toxic documents, supported by a log-likelihood ratio
# of at least _MIN_EVIDENCE.
_MIN_RATE_RATIO = 4.0
_MIN_EVIDENCE = 6.0
# Minimum mean attribution of a cue across the toxic documents that contain it.
_MIN_ATTRIBUTION = 0.01


class Tokens(Words):
    """Lowercased alphanumeric tokens that retain their byte offsets in the original ``texts``."""

    def __init__(self, texts: pa.Array):
        self.texts = encode_utf8(texts)
        super().__init__(list(map(_normalise_text, self.texts)), _TOKEN_BYTES)
        self.joined = np.ones(len(self), bool)
        self.joined[self.bounds[:-1][self.counts > 0]] = False

    def features(self) -> Iterator[np.ndarray]:
        """Yield per-token hash keys for each feature type: the full token, then stems of increasing length."""
        yield self.hashes()
        prefixes = self.heads()
        for length in _STEM_BYTES:
            yield mix64(prefixes << (64 - 8 * length) | length)

    def offsets(self, text: int, positions: np.ndarray) -> np.ndarray:
        """Convert token ``starts`` or ``ends`` to code point offsets within the document at index ``text``."""
        return to_code_point_offsets(self.texts[text], positions - self.origins[text])


def label_tokens(
    tokens: Tokens, is_toxic: np.ndarray, spans: Sequence[list[dict] | None]
) -> np.ndarray:
    """Return a toxicity label per token from annotated ``spans``, falling back to cues for unannotated documents."""
    token_labels = _find_toxic_cues(tokens, is_toxic)
    for doc_idx, doc_spans in enumerate(spans):
        if doc_spans is not None:
            doc_slice = slice(*tokens.bounds[doc_idx : doc_idx + 2])
            starts = tokens.offsets(doc_idx, tokens.starts[doc_slice])
            ends = tokens.offsets(doc_idx, tokens.ends[doc_slice])
            token_labels[doc_slice] = False
            for span in doc_spans:
                token_labels[doc_slice] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
    return token_labels


def _find_toxic_cues(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of cues: tokens in toxic documents whose word or stem accounts for the document's label."""
    doc_idx = tokens.owners()
    _, first_idx, inverse_idx = np.unique(
        tokens.hashes() ^ mix64(doc_idx), return_index=True, return_inverse=True
    )
    is_candidate = is_toxic[doc_idx[first_idx]]
    if is_candidate.all() or not is_candidate.any():
        return np.zeros(len(tokens), bool)
    best_llr = np.zeros(len(first_idx))
    cue_keys = np.zeros(len(first_idx), np.uint64)
    for keys in tokens.features():
        llr = _log_likelihood_ratios(keys[first_idx], is_candidate)
        cue_keys = np.where(llr > best_llr, keys[first_idx], cue_keys)
        best_llr = np.maximum(llr, best_llr)
    is_candidate &= best_llr >= _MIN_EVIDENCE
    is_candidate[is_candidate] = (
        _attribution_scores(cue_keys[is_candidate], doc_idx[first_idx][is_candidate])
        >= _MIN_ATTRIBUTION
    )
    return is_candidate[inverse_idx]


def _log_likelihood_ratios(keys: np.ndarray, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Return, per key occurrence, the binomial log-likelihood ratio for a rate ratio above ``_MIN_RATE_RATIO``."""
    _, key_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
    null_odds = _MIN_RATE_RATIO * in_toxic_doc.mean() / (1 - in_toxic_doc.mean())
    null_rate = null_odds / (1 + null_odds)
    rate = np.clip(np.bincount(key_idx, in_toxic_doc) / counts, null_rate, 1 - 1e-12)
    return (
        counts
        * (
            rate * np.log(rate / null_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - null_rate))
        )
    )[key_idx]


def _attribution_scores(cue_keys: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return, per cue occurrence, the cue's mean attribution across the documents that contain it.

    Each iteration splits a document's attribution among its cues in proportion to their totals over all documents.
    This downweights benign words that only look like cues because a toxic document was duplicated many times.
    """
    _, first_idx, inverse_idx = np.unique(
        cue_keys ^ mix64(doc_idx), return_index=True, return_inverse=True
    )
    _, cue_idx, doc_counts = np.unique(
        cue_keys[first_idx], return_inverse=True, return_counts=True
    )
    scores = doc_counts.astype(float)
    doc_idx = doc_idx[first_idx]
    for _ in range(3):
        scores = np.bincount(
            cue_idx, scores[cue_idx] / np.bincount(doc_idx, scores[cue_idx])[doc_idx]
        )
    return (scores / doc_counts)[cue_idx][inverse_idx]


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text and replace multibyte punctuation with spaces, preserving its byte length."""
    if text.isascii():
        return text.lower()
    lowercased = text.decode(errors="replace").lower().encode()
    text = lowercased if len(lowercased) == len(text) else text.lower()
    if any(lead_byte in text for lead_byte in b"\xc2\xe2\xe3"):
        return _WIDE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), text)
    return text
