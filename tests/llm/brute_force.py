"""Brute-force Python reference implementations of the operators, for small tables."""

import hashlib
import re
import string
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def extract_lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words: list, ngram_size: int) -> list[tuple]:
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def compute_ngram_overlap(
    docs: list[dict], benchmark_items: list[dict], ngram_size: int = 10
) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark_items:
        if words := extract_lowercase_words(item["text"]):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    rows = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc in docs:
        words = extract_lowercase_words(doc["text"])
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        rows.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_hit": len(matched_positions),
                "n_items": len(matched_item_ids),
                "items_sha256": sha256(",".join(sorted(map(str, matched_item_ids)))),
                "contaminated": bool(matched_positions),
            }
        )
    return rows


def repeats(docs: list[dict], ngram_size: int = 35) -> list[dict]:
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or "") for doc in docs]
    counts = Counter(
        ngram for words in word_lists for ngram in word_ngrams(words, ngram_size)
    )
    rows = []
    for doc, words in zip(docs, word_lists):
        starts = [
            i
            for i, ngram in enumerate(word_ngrams(words, ngram_size))
            if counts[ngram] > 1
        ]
        removed_positions = {
            i for start in starts for i in range(start, start + ngram_size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "kept_sha256": sha256(deduplicated_text),
            }
        )
    return rows


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def build_span_report(docs: list[dict], rules: dict, by_start: bool) -> list[dict]:
    rows = []
    for doc in docs:
        matched_spans = sorted(
            spans(doc["text"], rules), key=lambda span: by_start and span[1]
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in matched_spans)
            for kind in rules
        }
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in matched_spans)
        rows.append(
            {"doc_id": doc["doc_id"], **counts, "base_sha256": sha256(serialized_spans)}
        )
    return rows


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def kmers(text: str | None, ngram_size: int = 5) -> list[tuple]:
    words = extract_lowercase_words(text)
    return word_ngrams(words, min(ngram_size, len(words))) if words else []


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            merged = members[left] | members[right]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def near_copy_classes(texts: dict[int, str], threshold: float = 0.8) -> dict[int, int]:
    sequences = {doc_id: kmers(text) for doc_id, text in texts.items()}
    kmer_counts = {doc_id: Counter(sequence) for doc_id, sequence in sequences.items()}

    def are_near_duplicates(a: int, b: int) -> bool:
        if (texts[a] or "") == (texts[b] or ""):
            return True
        max_length = max(len(sequences[a]), len(sequences[b]))
        min_matches = threshold * max_length - 1e-9
        if not max_length or (kmer_counts[a] & kmer_counts[b]).total() < min_matches:
            return False
        return max_length - edit_distance(sequences[a], sequences[b]) >= min_matches

    return components(
        texts,
        ((a, b) for a in texts for b in texts if a < b and are_near_duplicates(a, b)),
    )
