"""Simple, unoptimized reference implementations of the corpus operators."""

import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from xxhash import xxh64_intdigest

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_base_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    recognizers = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in recognizers
        for m in re.finditer(regex, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def fingerprint(text):
    tokens = words(lower(text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def near_pairs(values, max_distance):
    """Return all (smaller, larger) pairs of distinct signed 64-bit values within the given Hamming distance."""
    sorted_values = np.unique(np.array(values, np.int64))
    bits = sorted_values.view(np.uint64)
    return {
        (int(left), int(right))
        for i, left in enumerate(sorted_values)
        for right in sorted_values[i + 1 :][
            np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= max_distance
        ]
    }


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def find_components(docs):
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row. IDs must be unique."""
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    signed = {
        doc_id: value - (value >> 63 << 64) for doc_id, value in fingerprints.items()
    }
    labels = groups(signed.values(), near_pairs(list(signed.values()), 3))
    component_ids = {}
    return [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids.setdefault(labels[signed[doc_id]], doc_id),
        )
        for doc_id in sorted(fingerprints)
    ]


def quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def deduplicated(docs):
    """Deduplicate lines across (doc_id, text) rows, returning (doc_id, text, n_lines, n_dropped).

    The first doc_id to contain a line, in input order, keeps it.
    """
    first_doc_ids, result = {}, []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(WHITESPACE)) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def compute_target_shares(sizes, weights, max_copies=3):
    """Allocate the total word count to sources by weight, redistributing any excess over a source's cap."""
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        shares = {source: words_per_weight * weights[source] for source in remaining}
        capped = {
            source: max_copies * sizes[source]
            for source in remaining
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
    return targets


def match_url_rule(url, rules):
    """Return (host, path, rule, verdict) using the longest matching rule."""
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, None))[-2:]
