"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from profilecast.llm.corpus import get_tokenizer_path


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items, size):
    return list(zip(*(items[offset:] for offset in range(size))))


def get_covered_positions(starts, size):
    return {start + offset for start in starts for offset in range(size)}


def find_contiguous_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def remove_repeated_ngrams(docs, size):
    counts = Counter(
        ngram for _, text in docs for ngram in sliding_windows(words(text), size)
    )
    for doc_id, text in docs:
        tokens = words(text)
        removed = get_covered_positions(
            (i for i, x in enumerate(sliding_windows(tokens, size)) if counts[x] > 1),
            size,
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        yield doc_id, len(tokens), len(removed), find_contiguous_spans(
            removed
        ), deduped_text


def deduplicate_substrings(docs, size):
    first_doc = {}
    for doc_id, text in sorted(docs, key=lambda doc: id_order(doc[0])):
        data = (text or "").encode()
        starts = range(len(data) - size + 1)
        dup_starts = (
            i
            for i in starts
            if first_doc.setdefault(data[i : i + size], doc_id) != doc_id
        )
        removed = get_covered_positions(dup_starts, size)
        yield doc_id, len(data), find_contiguous_spans(removed), bytes(
            x for i, x in enumerate(data) if i not in removed
        )


def maximal_repeats(texts, min_length):
    """Map each maximal repeat to its ``(text index, offset)`` occurrences."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def is_maximal(hits, shift):
        neighbors = {
            texts[n][i + shift] if 0 <= i + shift < len(texts[n]) else (n,)
            for n, i in hits
        }
        return len(neighbors) > 1

    return {
        x: hits
        for x, hits in occurrences.items()
        if is_maximal(hits, -1) and is_maximal(hits, len(x))
    }


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    n_repeated = len(
        get_covered_positions(
            (i for i, x in enumerate(sliding_windows(tokens, 3)) if counts[x] > 1), 3
        )
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def fingerprint(text, shingle_size=3):
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(shingle_size, len(tokens)))
    hashes = [xxhash.xxh64_intdigest(" ".join(x).encode(), 42) for x in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def find_connected_components(values, max_distance):
    """Group 64-bit values into components, linking pairs within the given Hamming distance."""
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def find_near_duplicates(docs):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    for component in find_connected_components([value for _, value in fingerprints], 2):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        component_id = min((doc_id for doc_id, _ in members), key=id_order)
        yield from (
            (doc_id, f"{value:016x}", component_id) for doc_id, value in members
        )


def encode_byte_bpe(docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in sorted(docs, key=lambda doc: (id_order(doc[0]), doc[1] or "")):
        yield doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def compute_token_checksums(docs):
    start = 0
    for doc_id, ids in encode_byte_bpe(docs):
        yield doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def compute_sentencepiece_digests(docs):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    for doc_id, text in docs:
        ids = processor.encode(text or "")
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(
            processor.decode(ids)
        )


def find_license_phrases(text):
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    tokens = terms(text)
    hits = [
        (start, labels[" ".join(ngram)])
        for size in (2, 3)
        for start, ngram in enumerate(sliding_windows(tokens, size))
        if " ".join(ngram) in labels
    ]
    starts = [start for start, _ in hits]
    names = ",".join(sorted({name for _, name in hits}))
    return (
        len(tokens),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        names,
    )


def measure_contamination(docs, benchmark_items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in sliding_windows(terms(text), min(ngram_size, len(terms(text)))):
            ngram_index[ngram].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in ngram_index:
                    hit_positions |= get_covered_positions([start], length)
                    matched_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(tokens), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )
