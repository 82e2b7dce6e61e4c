import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tapline.llm import simhash
from tapline.llm.linking import partition_into_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    brute_force_component_ids,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_simhash(text):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def perturb_text(text, seed):
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, any_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        generate_text(0, 20_000),
        *[generate_text(1, 30)] * 12,
    ]
    texts += [
        perturb_text(generate_text(base, 150), seed)
        for base in (2, 3)
        for seed in range(40)
    ]
    rows = [
        *enumerate(texts, start=-3),
        (None, generate_text(1, 30)),
        (None, "alone"),
        (0, "one"),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    cluster_ids = brute_force_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(fingerprints)) > len(set(cluster_ids)) + 20

    actual = collect_rows(
        simhash.cluster_by_simhash(make_documents_df(spark, rows), slice_rows=5)
    )
    assert_same_rows(
        [(i, fp % 2**64, c) for i, fp, c in actual],
        list(zip(ids, fingerprints, cluster_ids)),
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (5, generate_text(1, 40)),
        (2, generate_text(1, 40).upper().replace("É", "é").replace("Ñ", "ñ")),
    ]
    docs_df = make_documents_df(
        spark, [*rows, rows[1], (7, None), (8, ""), (9, "other"), (None, "nameless")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], (7, None), (9, "other")]
    )


def test_empty_table_has_no_clusters(spark):
    assert collect_rows(simhash.cluster_by_simhash(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_near_duplicate_fingerprints_share_a_bucket_at_any_scale(n_fingerprints):
    masks = simhash.build_blocking_masks(n_fingerprints, 4)
    rng = random.Random(0)
    assert (
        n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_pivot_filter_prunes_exactly_the_pairs_with_a_large_coordinate_difference():
    fingerprints = np.random.default_rng(0).integers(0, 2**63, 224)
    fingerprints[100:200] = fingerprints[:100] ^ 0b10110001
    distances = np.bitwise_count(fingerprints[:200, None] ^ fingerprints[200:]).astype(
        np.int8
    )
    batches = simhash.filter_pairs_by_pivots(
        distances, np.array([0, 200]), np.zeros(200, np.int8), 4
    )
    candidates = sorted(tuple(sorted(pair)) for a, b in batches for pair in zip(a, b))
    pairs = combinations(range(200), 2)
    assert candidates == [
        (a, b) for a, b in pairs if np.abs(distances[a] - distances[b]).max() <= 4
    ]
    assert 100 <= len(candidates) < 110


def test_hot_bucket_is_tiled_and_each_pair_is_compared_once(spark):
    df = spark.range(300).select(
        F.col("id").alias("node"), F.lit(7).cast("long").alias("cell")
    )
    tiles = {}
    for node, _, tile, side in collect_rows(partition_into_tiles(df, slice_rows=30)):
        tiles.setdefault(tile, []).append((node, side))
    pairs = (
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    )
    pair_counts = Counter(
        (a, b) for (a, side_a), (b, side_b) in pairs if side_a + side_b == 0
    )
    assert pair_counts == Counter(combinations(range(300), 2))
    assert max(map(len, tiles.values())) < 100
