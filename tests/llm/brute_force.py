"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def suffix_dedup(docs: list[tuple], length: int = 100) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: rank(doc[0])):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            sum(duplicate_mask),
            len(re.findall(b"\1+", duplicate_mask)),
            sha256(deduped),
        )
    return [results[doc] for doc in docs]


def decontamination(
    docs: list[tuple], benchmark_items: list[tuple], window: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := plain_words(text):
            for ngram in ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = []
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = plain_words(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                bool(matched_positions),
            )
        )
    return results


def substring_dedup(docs: list[tuple], window: int = 50) -> list[tuple]:
    min_rank_by_ngram = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        for ngram in ngrams(spaced_words(text), window):
            min_rank_by_ngram.setdefault(ngram, rank(doc_id))
    results = []
    for doc_id, text in docs:
        words, duplicate_positions = spaced_words(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if min_rank_by_ngram[ngram] < rank(doc_id):
                duplicate_positions.update(range(start, start + window))
        deduped = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        results.append((doc_id, len(words), len(duplicate_positions), sha256(deduped)))
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = spaced_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return set(ngrams(words, min(width, len(words)))) if words else set()


def near_duplicates(
    docs: list[tuple], width: int = 3, percent: int = 85
) -> list[tuple]:
    shingle_ids = {}
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text, width)
        }
        for _, text in docs
    ]
    clusters = [{row} for row in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and right not in clusters[left]
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                merged = clusters[left] | clusters[right]
                for row in merged:
                    clusters[row] = merged
    canonical_ids = [
        min((docs[row][0] for row in cluster), key=rank) for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingle_set, canonical_id in zip(
            docs, shingle_sets, canonical_ids
        )
    ]


def chunk_tokens(docs: list[tuple], tokenizer, max_tokens: int = 1024) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            sorted(range(len(token_ids), 0, -max_tokens))
        ):
            chunk = token_ids[max(0, end - max_tokens) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            results.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum)
            )
    return results


def quality_counts(docs: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        words = spaced_words(text)
        lines = [line for line in (text or "").split("\n") if spaced_words(line)]
        counts = Counter(ngrams(words, 5))
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams(words, 5))
            if counts[ngram] > 1
            for offset in range(5)
        }
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        results.append((doc_id, *metrics, failed))
    return results


def license_phrases(docs: list[tuple]) -> list[tuple]:
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    results = []
    for doc_id, text in docs:
        words = plain_words(text)
        candidates = [
            (start, " ".join(ngram))
            for width in (2, 3)
            for start, ngram in enumerate(ngrams(words, width))
        ]
        matches = {
            start: labels[phrase] for start, phrase in candidates if phrase in labels
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        results.append(
            (
                doc_id,
                len(words),
                len(matches),
                first,
                last,
                ",".join(sorted(set(matches.values()))),
            )
        )
    return results


def identifiers(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def identifier_counts(docs: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        spans = identifiers(text)
        counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))
        results.append(
            (
                doc_id,
                *(counts[kind] for kind in ("email", "ip", "card", "phone")),
                digest,
            )
        )
    return results


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
