import random
import re
from itertools import combinations

import pytest
import xxhash

from buycast.llm.simhash import (
    drop_near_copies,
    find_fingerprint_edges,
    compute_fingerprints,
    cluster_by_simhash,
)
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    find_connected_components,
    documents,
    sort_rows,
    generate_text,
    collect_sorted,
    normalize_docs,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    docs = [*EDGE_CASE_DOCS, (8000, generate_text(rng, 70_000))]
    for group in range(6):
        words = generate_text(rng, 900).split()
        for copy in range(8):
            words[rng.randrange(len(words))] = "edited"
            docs.append((group + 10 * copy, " ".join(words)))

    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in normalize_docs(docs)
    ]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    components = find_connected_components(
        distinct_fingerprints,
        (
            p
            for p in combinations(distinct_fingerprints, 2)
            if hamming_distance(*p) <= 2
        ),
    )
    expected = [
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in fingerprints
                if components[other_fp] == components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    ]

    assert len(set(components.values())) < len(distinct_fingerprints)
    result_df = cluster_by_simhash(documents(spark, docs))
    assert collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    actual = (
        compute_fingerprints(documents(spark, [(1, " Ab\tÉ\n c ")])).first().fingerprint
    )
    assert actual == spark.sql("SELECT xxhash64('ab É c')").first()[0]


def generate_clustered_fingerprints() -> set[int]:
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    return {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
        for centre in centres
        for _ in range(14)
    }


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_emits_each_pair_within_max_distance_once(spark, max_distance):
    fingerprints = sorted(generate_clustered_fingerprints())
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert collect_sorted(
        find_fingerprint_edges(fingerprints_df, max_distance)
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_distance", [2, 3])
def test_cells_over_capacity_preserve_connected_components(spark, max_distance):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_sorted(
        find_fingerprint_edges(fingerprints_df, max_distance, cell_capacity=3)
    )

    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    reference_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(3, "a b c"), (2, "A  b c"), (2, "A  b c"), (4, "x"), (None, "y")]
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [(2, "A  b c"), (4, "x")]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
