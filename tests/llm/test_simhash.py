import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from farelake.llm import hamming_join, queries
from farelake.llm.hamming_trie import HammingTrie
from farelake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from farelake.sources.scratch import Scratch
from tests.llm.support import (
    count_row_occurrences,
    make_documents_df,
    generate_text,
    stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import values


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << b
        for b in range(64)
        if 2 * (hashes >> np.uint64(b) & 1).sum() > len(hashes)
    )


def reference_components(keys, edges):
    components = {key: {key} for key in keys}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def find_pairs_within_distance(keys, max_distance):
    return [
        (a, b)
        for a in keys
        for b in keys
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_key_chains(seed, n):
    """Generate chains of keys whose successive Hamming distances straddle the match threshold."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    while len(keys) < n:
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 30]))
        keys.append(rng.choice(keys) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(keys))


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_components_match_brute_force(distance):
    keys = generate_key_chains(distance, 600)
    trie = HammingTrie(np.array(keys, np.uint64), np.array([0, len(keys)]))
    actual = {key: keys[root] for key, root in zip(keys, trie.groups_within(distance))}
    assert actual == reference_components(
        keys, find_pairs_within_distance(keys, distance)
    )


def test_trie_connects_dense_cluster_without_enumerating_all_pairs():
    keys = np.arange(1 << 18, dtype=np.uint64)
    assert not HammingTrie(keys, np.array([0, len(keys)])).groups_within(4).any()


@pytest.mark.parametrize("assumed_keys", [1, 10**7])
def test_spanning_links_preserve_components_across_runs_and_tables(
    spark, fragmented, monkeypatch, assumed_keys
):
    block_orders = hamming_join._block_orders(4, assumed_keys)
    assert len(block_orders) == (5 if assumed_keys == 1 else 15)
    monkeypatch.setattr(hamming_join, "_block_orders", lambda *_: block_orders)
    keys = np.array(generate_key_chains(7, 250), np.uint64).view(np.int64).tolist()
    with Scratch() as scratch:
        fingerprints_df = table(spark, "fingerprint long", zip(keys))
        edges = values(hamming_join.spanning_links(fingerprints_df, 4, scratch))
    assert reference_components(keys, edges) == reference_components(
        keys, find_pairs_within_distance(keys, 4)
    )


def test_deduplication_handles_edge_cases_and_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 70_000)
    groups = {
        1: [(1, None), (2, ""), (3, " \t\n")],
        4: [(4, long_text), (5, long_text.upper() + " more"), (None, long_text)],
        6: [(6, "Two  words"), (6, "Two  words"), (7, "two\nWORDS")],
        8: [(8, "É two\xa0words")],
        None: [(None, generate_text(2, 50))],
    }
    docs_df = add_conflicting_columns(
        make_documents_df(spark, sum(groups.values(), []))
    )
    actual = near_duplicate_groups(docs_df).collect()
    assert Counter(
        (i, fingerprint % 2**64, group_id) for i, fingerprint, group_id in actual
    ) == Counter(
        (i, reference_simhash(text), group_id)
        for group_id, rows in groups.items()
        for i, text in rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        rows[0] for rows in groups.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    rows = sorted(stored_rows(data_dir, "documents", "doc_id", "text"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    first_id_by_root = {}
    expected = [
        (i, f"{key:016x}", first_id_by_root.setdefault(roots[key], i))
        for i, key in fingerprints.items()
    ]
    assert len(first_id_by_root) < len(rows)
    assert values(queries.simhash_groups(spark, data_dir)) == expected
