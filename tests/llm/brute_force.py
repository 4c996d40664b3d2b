"""Brute-force reference implementations used to verify the corpus operators."""

import math
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def repeated_word_positions(texts: list[str | None], size: int) -> list[set[int]]:
    """Return, per text, the word positions covered by an n-gram that repeats anywhere in ``texts``."""
    ngrams_by_text = [word_ngrams(split_words(text), size) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        for ngrams in ngrams_by_text
    ]


def base_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_word_positions([text], 3)[0]),
    }


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(_LOWER_CASE))
    shingles = word_ngrams(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def top_k_matches(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    matches = Counter()
    for query_id, query in queries:
        others = list(candidates)
        if (query_id, query) in others:
            others.remove((query_id, query))
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id is None, vec_id)
            for vec_id, vector in others
        )
        matches.update(
            (query_id, rank, id_, -score)
            for rank, (score, _, id_) in enumerate(scored[:k], 1)
        )
    return matches


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def min_bin_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], sum(loads[i : i + 1]) + length, *loads[i + 1 :])))
            for loads in packings
            for i in range(len(loads) + 1)
            if sum(loads[i : i + 1]) + length <= capacity
        }
    return min(map(len, packings))


def token_counts(name: str, texts: list[str | None]) -> list[int]:
    if name.endswith(".json"):
        return list(map(len, token_ids(name, texts)))
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    return [len(model.encode(text or "")) for text in texts]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].add(prefix)

    def subtree(prefix):
        return [
            prefix,
            *(node for child in children[prefix] for node in subtree(child)),
        ]

    def count_saved_tokens(prefix):
        return (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0

    return [
        {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": len(children[prefix]),
            "n_leaves": sum(not children[node] for node in subtree(prefix)),
            "saved_tokens": sum(map(count_saved_tokens, subtree(prefix))),
            "ends_sha256": digest(
                ",".join(
                    str(id_) for id_ in ids if len(conversations[id_]) == len(prefix)
                )
            ),
        }
        for prefix, ids in ids_by_prefix.items()
    ]


def merkle_leaf(row: tuple) -> str:
    encoded_fields = (
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )
    return digest("".join(encoded_fields))


def merkle_tree(digests: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of ``digests`` and the inclusion proof for each one."""
    if len(digests) == 1:
        return digests[0], [[]]
    groups = [
        digests[start : start + fanout] for start in range(0, len(digests), fanout)
    ]
    root, parent_proofs = merkle_tree(
        [digest("".join(group)) for group in groups], fanout
    )
    return root, [
        [{"before": "".join(group[:i]), "after": "".join(group[i + 1 :])}, *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def merkle_manifest(rows: list[tuple], fanout: int) -> tuple[str, list[dict]]:
    """Return the Merkle root and leaf records for ``(id, source, language, length, text)`` rows."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    leaves_by_source = [
        sorted(
            (row[0] is not None, row[0], merkle_leaf(row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    trees = [
        merkle_tree([leaf for *_, leaf in leaves], fanout)
        for leaves in leaves_by_source
    ]
    root, source_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        dict(
            doc_id=id_,
            source=source,
            position=i,
            leaf=leaf,
            subroot=subroot,
            proof=proof + source_proof,
        )
        for source, leaves, (subroot, proofs), source_proof in zip(
            sources, leaves_by_source, trees, source_proofs
        )
        for i, ((_, id_, leaf), proof) in enumerate(zip(leaves, proofs))
    ]


def normalize_weights(weights: dict) -> dict:
    return {name: weight / sum(weights.values()) for name, weight in weights.items()}


def trigram_buckets(text: str) -> list[int]:
    words = [
        b"\0%b\0" % word
        for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
    ]
    codes = (
        a << 16 | c << 8 | b
        for word in words
        for a, b, c in zip(word, word[1:], word[2:])
    )
    return [code * 0x9E3779B1 % 2**32 >> 16 for code in codes]


def language_posteriors(examples: dict[str, str], rows: list[tuple]) -> list[dict]:
    """Return language posteriors for ``(text, declared language, (suffix, domain, host) or ())`` rows."""
    counts = {lang: Counter(trigram_buckets(text)) for lang, text in examples.items()}
    totals = {lang: counter.total() for lang, counter in counts.items()}
    languages = [*examples, "und"]

    def bucket_probability(lang, bucket):
        return (
            2**-16
            if lang == "und"
            else 0.8 * counts[lang][bucket] / totals[lang] + 0.2 / 2**16
        )

    def likelihood(lang, text):
        return math.prod(
            bucket_probability(lang, bucket) ** (1 / 3)
            for bucket in trigram_buckets(text)
        )

    text_probs = [
        normalize_weights({lang: likelihood(lang, text) for lang in languages})
        for text, *_ in rows
    ]

    def soft_count(lang, indices):
        return sum(text_probs[i][lang] for i in indices)

    def smoothed_tag_count(tag, lang):
        tagged_indices = (i for i, row in enumerate(rows) if row[1] == tag)
        return soft_count(lang, tagged_indices) + 20 * (
            0.9 * (tag == lang) + 0.1 / len(languages)
        )

    posteriors = []
    for row_index, (_, declared, url_parts) in enumerate(rows):
        prior = normalize_weights(
            {lang: 1 + soft_count(lang, range(len(rows))) for lang in languages}
        )
        for level, url_part in enumerate(url_parts):
            others = [
                i
                for i, row in enumerate(rows)
                if i != row_index and url_part in row[2][level:][:1]
            ]
            prior = normalize_weights(
                {
                    lang: soft_count(lang, others) + 20 * prior[lang]
                    for lang in languages
                }
            )
        joint = {lang: text_probs[row_index][lang] * prior[lang] for lang in languages}
        if declared:
            for lang in languages:
                joint[lang] *= normalize_weights(
                    {tag: smoothed_tag_count(tag, lang) for tag in languages}
                )[declared]
        posteriors.append(normalize_weights(joint))
    return posteriors


def good_probabilities(votes: list[list[int]], iterations: int = 300) -> list[float]:
    """Estimate P(good) per text by expectation-maximisation. Votes are 1 (good), -1 (bad) or 0 (abstain)."""
    votes_by_rule = list(zip(*votes))
    prior, good_accuracies, bad_accuracies = (
        0.5,
        [0.95] * len(votes_by_rule),
        [0.4] * len(votes_by_rule),
    )

    def posterior(text_votes):
        odds = prior / (1 - prior)
        for vote, good_acc, bad_acc in zip(text_votes, good_accuracies, bad_accuracies):
            odds *= {
                1: max(good_acc / (1 - bad_acc), 1),
                0: 1,
                -1: min((1 - good_acc) / bad_acc, 1),
            }[vote]
        return odds / (1 + odds)

    def accuracy(rule_votes, weights, label, prior_accuracy):
        weighted_votes = [
            (vote, weight) for vote, weight in zip(rule_votes, weights) if vote
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + 10 * prior_accuracy) / (
            sum(weight for _, weight in weighted_votes) + 10
        )

    for _ in range(iterations):
        p_good = list(map(posterior, votes))
        prior = (sum(p_good) + 1) / (len(p_good) + 2)
        good_accuracies = [
            accuracy(rule_votes, p_good, 1, 0.95) for rule_votes in votes_by_rule
        ]
        bad_accuracies = [
            accuracy(rule_votes, [1 - p for p in p_good], -1, 0.4)
            for rule_votes in votes_by_rule
        ]
    return list(map(posterior, votes))


def gated_attention_score(
    weights: dict, bag: list[list[float]]
) -> tuple[float, list[float]]:
    """Return a bag's gated-attention score and the attention weight of each instance."""

    def dot(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True))

    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    def unnormalized_attention(h):
        units = zip(weights["content"].T, weights["gate"].T)
        gated = [
            math.tanh(dot(h, content)) * sigmoid(dot(h, gate))
            for content, gate in units
        ]
        return math.exp(dot(gated, weights["attention"]))

    layer = list(zip(weights["encoder"].T, weights["encoder_bias"]))
    encoded = [[math.tanh(dot(x, unit) + bias) for unit, bias in layer] for x in bag]
    attention = list(
        normalize_weights(
            dict(enumerate(map(unnormalized_attention, encoded)))
        ).values()
    )
    pooled = [dot(attention, unit) for unit in zip(*encoded)]
    return (
        sigmoid(dot(pooled, weights["classifier"]) + weights["classifier_bias"][0]),
        attention,
    )
