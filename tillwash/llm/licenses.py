"""Detect license notices using conditional compression and verify them by word alignment.

Candidate blocks are the spans around cue words. Each block is compressed with every template as a
raw zstandard dictionary: the more of a template it contains, the better it compresses. Templates
are ranked by bytes saved, relative to the savings on their own text. Those above a threshold are
aligned with the block's words and accepted only if there are few differences and none changes the
meaning. Compression scores are noisy, so a template is also aligned, regardless of its score, if it
shares an n-gram with the block of the length that any accepted match must contain. The ranking
therefore introduces no false negatives.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_sort,
    coalesce,
    col,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwash.functions.rows import column
from tillwash.llm.batches import map_texts
from tillwash.llm.license_templates import (
    CUE_PATTERN,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    USAGES,
    LicenseTemplate,
)

UNLICENSED = "none"

_FINDINGS_TYPE = """array<struct<license: string, usage: string, start: long, end: long,
    saved_bytes: long, similarity: double, missing: array<string>, added: array<string>>>"""

# A template is a candidate if it achieves this fraction of the savings on its own text. Entropy
# coding adds a few bytes of noise to the savings, which matters for the shortest notices.
_MIN_SAVINGS_RATIO = 0.2
_TOLERANCE_BYTES = 4

# Appended to every block. Zstandard does not look for matches at the very end of its input and
# skips entropy coding when few bytes remain, so without padding a good dictionary could score worse.
_COMPRESSION_PADDING = hashlib.sha512().hexdigest().encode()

_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
_VERSION_WORDS = ("version", "v")

# A notice is ignored if it starts within _NEGATION_WINDOW words after a negation in the same clause.
_NEGATIONS = frozenset(["no", "not", "never"])
_NEGATION_WINDOW = 4
_CLAUSE_END_PATTERN = re.compile(r"[.,;!?|]|\n\s*\n")


def _normalize_word(word: str) -> str:
    """Lowercase a word, standardize the spelling of "license" and strip a ".0" version suffix."""
    return word.lower().replace("licence", "license").removesuffix(".0")


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor with ``words`` as its raw dictionary, padded to meet the 8-byte minimum."""
    content = _encode_words(words) + bytes(8)
    raw_dict = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=6, dict_data=raw_dict, write_content_size=False
    )


def _find_candidate_spans(
    text: str, cues: re.Pattern, margin: int, max_notice_length: int
) -> Iterator[tuple[int, int]]:
    """Yield spans around cues. Long spans are split with enough overlap to fit a full notice."""
    start = end = None
    for cue in cues.finditer(text):
        if start is not None and cue.start() - margin > end:
            yield start, end
            start = None
        if start is None:
            start = max(cue.start() - margin, 0)
        elif end - start > 4 * max_notice_length:
            yield start, end
            start = end - 2 * max_notice_length
        end = min(cue.end() + margin, len(text))
    if start is not None:
        yield start, end


def _align(
    template_words: list[str], words: list[str], window: range
) -> tuple[int, int, list, list]:
    """Align a template within ``window``. Return start, stop, and missing and added word indices."""
    matcher = SequenceMatcher(
        None, template_words, words[window.start : window.stop], autojunk=False
    )
    blocks = [block for block in matcher.get_matching_blocks() if block.size]
    matched_in_template = {i for pos, _, size in blocks for i in range(pos, pos + size)}
    matched_in_text = {
        window.start + i for _, pos, size in blocks for i in range(pos, pos + size)
    }
    start = min(matched_in_text)
    stop = max(matched_in_text) + 1
    missing = [i for i in range(len(template_words)) if i not in matched_in_template]
    return (
        start,
        stop,
        missing,
        [i for i in range(start, stop) if i not in matched_in_text],
    )


def _changes_meaning(words: list[str], indices: list[int]) -> bool:
    return any(
        words[i] in DISTINGUISHING_WORDS or (i > 0 and words[i - 1] in _VERSION_WORDS)
        for i in indices
    )


def _is_negated(text: str, tokens: list[re.Match], index: int) -> bool:
    """Return whether a negation closely precedes the token at ``index`` in the same clause."""
    return any(
        token[0].lower() in _NEGATIONS
        and not _CLAUSE_END_PATTERN.search(text, token.end(), tokens[index].start())
        for token in tokens[max(index - _NEGATION_WINDOW, 0) : index]
    )


def _tolerance(word_count: int, min_similarity: float) -> tuple[int, int]:
    """Return the maximum number of edits and the n-gram length they are sure to leave intact."""
    max_edits = int(word_count * (1 - min_similarity))
    return max_edits, -(-(word_count - max_edits) // (max_edits + 1))


def _ngrams(words: list[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(length)))


def _find_template_matches(
    template_words: list[str], words: list[str], min_similarity: float
) -> Iterator[dict]:
    """Yield every fuzzy match of the template in ``words``, with its missing and added words."""
    matcher = SequenceMatcher(None, template_words, words, autojunk=False)
    max_edits, min_ngram_length = _tolerance(len(template_words), min_similarity)
    pending_ranges = [(0, len(words))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        template_pos, text_pos, size = matcher.find_longest_match(
            0, len(template_words), low, high
        )
        if size < min_ngram_length:
            continue
        offset = text_pos - template_pos
        window = range(
            max(offset - max_edits, low),
            min(offset + len(template_words) + max_edits, high),
        )
        start, stop, missing, added = _align(template_words, words, window)
        meaning_changed = _changes_meaning(template_words, missing) or _changes_meaning(
            words, added
        )
        if len(missing) + len(added) > max_edits or meaning_changed:
            start, stop = text_pos, text_pos + size
        else:
            yield {
                "words": range(start, stop),
                "similarity": 1 - (len(missing) + len(added)) / len(template_words),
                "missing": [template_words[i] for i in missing],
                "added": [words[i] for i in added],
            }
        pending_ranges += [(low, start), (stop, high)]


def _resolve_overlaps(findings: list[dict]) -> list[dict]:
    """Sort findings by start, keeping the one with the highest ``agreement`` where they overlap."""
    resolved: list[dict] = []
    for finding in sorted(findings, key=lambda x: (x["start"], x["license"])):
        if not resolved or finding["start"] >= resolved[-1]["end"]:
            resolved.append(finding)
        elif finding["agreement"] > resolved[-1]["agreement"]:
            resolved[-1] = finding
    return resolved


class _LicenseScanner:
    def __init__(
        self, templates, cues: str, min_similarity: float, result_type: pa.DataType
    ):
        self.templates = templates
        self.min_similarity = min_similarity
        self.cues = re.compile(cues, re.IGNORECASE)
        self.result_type = result_type
        self.wordings = [
            list(map(_normalize_word, _WORD_PATTERN.findall(template.text)))
            for template in templates
        ]
        self.plain = _build_compressor([])
        self.primed = [_build_compressor(words) for words in self.wordings]
        self.own_savings = np.array(
            [self._savings(words)[index] for index, words in enumerate(self.wordings)]
        )
        self.templates_by_run: dict[tuple[str, ...], set[int]] = {}
        for index, words in enumerate(self.wordings):
            for ngram in _ngrams(words, _tolerance(len(words), min_similarity)[1]):
                self.templates_by_run.setdefault(ngram, set()).add(index)
        self.run_lengths = set(map(len, self.templates_by_run))
        # Upper bound on the distance from any part of a notice to a cue, allowing for indentation.
        gaps = [
            len(gap) for template in templates for gap in self.cues.split(template.text)
        ]
        self.reach = 3 * max(gaps) // 2 + 40
        self.longest = (
            3 * max(len(template.text) for template in templates) // 2 + self.reach
        )

    def _savings(self, words: list[str]) -> np.ndarray:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        block = _encode_words(words) + _COMPRESSION_PADDING
        sizes = [len(compressor.compress(block)) for compressor in self.primed]
        return len(self.plain.compress(block)) - np.array(sizes)

    def _quoted(self, words: list[str]) -> list[int]:
        """Return indices of templates sharing an n-gram long enough for ``_find_template_matches``."""
        ngrams = (
            ngram for length in self.run_lengths for ngram in _ngrams(words, length)
        )
        ngram_lookup = self.templates_by_run
        return [
            index
            for ngram in ngram_lookup.keys() & ngrams
            for index in ngram_lookup[ngram]
        ]

    def _in_block(self, text: str, start: int, end: int) -> Iterator[dict]:
        tokens = list(_WORD_PATTERN.finditer(text, start, end))
        words = [_normalize_word(token[0]) for token in tokens]
        savings = self._savings(words)
        savings_ratios = (savings + _TOLERANCE_BYTES) / np.maximum(self.own_savings, 1)
        is_candidate = savings_ratios >= _MIN_SAVINGS_RATIO
        is_candidate[self._quoted(words)] = True
        ranking = np.argsort(-savings_ratios, kind="stable")
        for index in ranking[is_candidate[ranking]]:
            template = self.templates[index]
            template_words = self.wordings[index]
            for match in _find_template_matches(
                template_words, words, self.min_similarity
            ):
                if _is_negated(text, tokens, match["words"][0]):
                    continue
                yield match | {
                    "license": template.license,
                    "usage": template.usage,
                    "start": tokens[match["words"][0]].start(),
                    "end": tokens[match["words"][-1]].end(),
                    "saved_bytes": int(savings[index]),
                    "agreement": len(template_words) * match["similarity"],
                }

    def __call__(self, texts: pa.Array) -> pa.Array:
        findings: list[list[dict]] = [[] for _ in range(len(texts))]
        has_cue = pc.match_substring_regex(texts, self.cues.pattern, ignore_case=True)
        for row_index in pc.indices_nonzero(has_cue).to_pylist():
            text = texts[row_index].as_py()
            blocks = _find_candidate_spans(text, self.cues, self.reach, self.longest)
            matches = [
                match
                for start, end in blocks
                for match in self._in_block(text, start, end)
            ]
            findings[row_index] = _resolve_overlaps(matches)
        return pa.array(findings, self.result_type)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
    min_similarity: float = 0.9,
    text_column="text",
) -> DataFrame:
    """Add or replace the ``findings``, ``licenses`` and ``usage`` columns.

    Each finding contains the license and usage, the span in code points (end exclusive), the bytes
    saved by the template, and the words ``missing`` from or ``added`` to the template. These edits
    must not lower ``similarity`` below ``min_similarity``, so short notices must match exactly. A
    notice that closely follows a negation in the same clause is ignored. Overlaps are resolved by
    the most matching words, then the earliest start, then the license id that sorts first.

    ``licenses`` holds the sorted distinct licenses, and ``usage`` is their most restrictive usage.
    Text without a notice, including null or empty text, gets empty arrays and the usage ``none``.
    Each row's full text is scanned independently, without a shuffle.

    Raises ``ValueError`` if a template contains none of the ``cues``, as it could not be detected.
    """
    for template in templates:
        if not re.search(cues, template.text, re.IGNORECASE):
            raise ValueError(f"a template of {template.license} holds no cue")
    result_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))
    scanner_args = tuple(templates), cues, min_similarity, result_type
    findings = map_texts(
        column(text_column), lambda: _LicenseScanner(*scanner_args), _FINDINGS_TYPE
    )
    usages = col("findings.usage")
    usage_cases = [
        when(array_contains(usages, usage), usage) for usage in reversed(USAGES)
    ]
    return docs.withColumn("findings", findings).withColumns(
        {
            "licenses": array_sort(array_distinct("findings.license")),
            "usage": coalesce(*usage_cases, lit(UNLICENSED)),
        }
    )
