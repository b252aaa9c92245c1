import math
import random
from bisect import bisect_left
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import line_dedup, neighbourhoods
from haulbook.llm.arrays import to_code_points
from haulbook.llm.edit_distance import (
    compare_edits,
    pairs_within_edits,
    parity_words,
    within_edits,
)
from haulbook.llm.line_dedup import BAND_RATIO, LineMatchConfig, deduplicate_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    brute_force_components,
    create_texts_df,
)

RESULT_COLUMNS = ("document.doc_id", "document.text", "lines_kept", "lines_removed")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits, alphabet="abé🚚"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(1500):
        original = "".join(rng.choices("ab", k=rng.randint(0, 14)))
        edited, limit = apply_random_edits(
            rng, original, rng.randint(0, 8), "abc"
        ), rng.choice([0, 1, 2, 3, 5, 31])
        sequences = (
            np.array(list(map(ord, text)), np.uint32) for text in (original, edited)
        )
        assert within_edits(*sequences, limit) == (
            edit_distance(original, edited) <= limit
        ), (original, edited, limit)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
def test_candidate_filters_have_no_false_negatives(max_edits):
    rng = random.Random(max_edits)
    config = LineMatchConfig(max_edits, min_length=max_edits + 1)
    for _ in range(300):
        line = generate_random_text(rng, 8)[: rng.randint(2 * max_edits + 1, 30)]
        pair = pa.array(
            sorted([line, apply_random_edits(rng, line, max_edits)], key=len)
        )
        shorter_keys, longer_keys = config.keys(pair).to_pylist()
        assert set(shorter_keys[: max_edits + 1]) & set(longer_keys), pair
        assert compare_edits(pair, max_edits).possible.all()


def test_large_clusters_and_edge_case_texts_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(3)
    base_lines = [generate_random_text(rng, 9)[:size] for size in (19, 21, 30)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(120)
    ]
    lines += [f"order number {rng.randrange(10**4):04d} has shipped" for _ in range(60)]
    lines += ["home"] * 60 + ["", " "] * 9
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
        *EDGE_CASE_TEXTS * 2,
    ]

    first_occurrences = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate((text or "").split("\n")):
            first_occurrences.setdefault(line, (doc_id, line_number, line))

    def is_match(left, right):
        lengths = sorted((len(left[2]), len(right[2])))
        return (
            lengths[0] >= max(20, lengths[1] - 2)
            and edit_distance(left[2], right[2]) <= 2
        )

    representatives = set(
        brute_force_components(
            (
                occurrence
                for line, occurrence in first_occurrences.items()
                if line.strip()
            ),
            is_match,
        ).values()
    )
    expected = []
    for doc_id, text in enumerate(texts):
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(doc_lines)
            if not line.strip() or (doc_id, line_number, line) in representatives
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                sum(bool(line.strip()) for line in retained_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    assert_same_rows(
        deduplicate_lines(
            create_texts_df(spark, enumerate(texts)), block_items=8
        ).select(*RESULT_COLUMNS),
        expected,
    )


def test_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = generate_random_text(random.Random(4), 40_000)
    rows = [
        (None, "menu"),
        (1, f"menu\n{long_line}"),
        (2, f"X{long_line}Y\nend"),
        (3, f"XX{long_line[:-9]}ZZZ"),
        *[(4, "a\na")] * 2,
    ]
    rows.append((5, long_line[: len(long_line) * 97 // 100]))
    expected = [
        (1, long_line, 1, 1),
        (2, "end", 1, 1),
        (3, "", 0, 1),
        (4, "a", 1, 1),
        (4, "a", 1, 1),
    ]
    expected += [(*rows[-1], 1, 0), (*rows[0], 1, 0)]
    deduped_df = deduplicate_lines(create_texts_df(spark, rows))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS, "document.lines_kept") == [
        (*row, "extra") for row in expected
    ]


def test_templated_lines_avoid_all_pairs_comparison(spark, tile_rows):
    rng = random.Random(5)
    template = "Parcel {:08x} left the depot and will reach you within three working days, ref {:08x}"
    lines = [
        template.format(rng.getrandbits(32), rng.getrandbits(32)) for _ in range(3000)
    ]
    lines += [apply_random_edits(rng, line, 2) for line in lines[:200]]
    deduped_df = deduplicate_lines(
        create_texts_df(spark, enumerate(lines)), block_items=50
    )
    assert collect_sorted_rows(
        deduped_df.filter("lines_removed > 0"), "document.doc_id"
    ) == list(zip(range(3000, 3200)))
    assert sum(tile_rows) < 8 * len(lines)


def test_paragraph_with_replaced_word_is_near_duplicate(spark):
    # The paragraph and its edited copies are synthetic test data.
    prefix, suffix = (
        generate_random_text(random.Random(seed), 30) for seed in range(2)
    )
    lines = [f"{prefix} {word} {suffix}" for word in ("the", "wavy", "W" * 20)]
    documents_df = create_texts_df(
        spark,
        enumerate([*lines, "a short line with the end", "a short line with wavy end"]),
    )
    assert collect_sorted_rows(
        deduplicate_lines(documents_df).filter("lines_removed > 0"), "document.doc_id"
    ) == [(1,)]
    assert (
        deduplicate_lines(documents_df, LineMatchConfig(edit_percent=0))
        .filter("lines_removed > 0")
        .isEmpty()
    )


def test_edit_distances_exceeding_machine_word_size():
    rng = random.Random(6)
    for _ in range(20):
        original = generate_random_text(rng, 60)
        edited = apply_random_edits(rng, original, rng.randint(50, 150))
        sequences = [np.array(list(map(ord, text))) for text in (original, edited)]
        distance = edit_distance(original, edited)
        assert within_edits(*sequences, distance) and not within_edits(
            *sequences, distance - 1
        )


def test_vectorized_comparison_matches_single_pair_comparison(monkeypatch):
    monkeypatch.setattr("haulbook.llm.edit_distance.FEWEST_LANES", 1)
    rng = random.Random(9)
    for size in (0, 5, 40, 100, 130, 250, 600, 1300):
        base = "".join(rng.choices("ab", k=size))
        lines = [
            apply_random_edits(rng, base, rng.randint(0, size // 20 + 2), "abc")
            for _ in range(40)
        ]
        comparison = compare_edits(pa.array(lines), 2, 3)
        for i, candidates in enumerate(map(np.flatnonzero, comparison.possible[:10])):
            assert list(comparison.narrow(i, candidates)) == [
                j for j in candidates if comparison.confirm(i, j)
            ]


@pytest.mark.parametrize("percent", [1, 3, 5, 20])
def test_candidate_filters_have_no_false_negatives_for_long_lines(percent):
    # The lines and their edited copies are synthetic test data.
    rng = random.Random(percent)
    config = LineMatchConfig(edit_percent=percent)
    for _ in range(300):
        line = edited = generate_random_text(rng, 700, rng.choice(["a", "abcdefgh"]))[
            : rng.randint(config.long_from, 2000)
        ]
        num_edits = len(line) * percent // 100
        edit_type = rng.choice(["insert", "replace", "shift back"])
        for edit_index in reversed(range(num_edits)):
            position = edit_index * (len(line) // (num_edits + 1)) + 1
            is_deletion = edit_type == "shift back" and edit_index < num_edits // 2
            edited = (
                edited[:position]
                + "🚚" * (not is_deletion)
                + edited[position + (is_deletion or edit_type == "replace") :]
            )
        pair, band = pa.array([line, edited]), int(math.log(len(edited), BAND_RATIO))
        for num_pieces in (1, 3):
            segments, segment_indices, probes = (
                keys.to_pylist() for keys in config.band_keys(pair, band, num_pieces)
            )
            edited_keys = {*segments[1], *probes[1]}
            matched_indices = {
                segment_index
                for segment_index, key in zip(segment_indices[0], segments[0])
                if key in edited_keys
            }
            assert len(matched_indices) >= (num_edits + 1) * num_pieces - num_edits
        comparison = compare_edits(pair, config.max_edits, percent)
        assert comparison.possible.all() and comparison.confirm(0, 1)


@pytest.mark.parametrize("block_items", [4, 512])
def test_length_scaled_edit_limits_match_brute_force(spark, block_items):
    # The lines and their edited copies are synthetic test data.
    rng = random.Random(7)
    config = LineMatchConfig()
    lines = []
    for size in (config.long_from - 1, config.long_from + 1, 108, 135, 169, 264, 1262):
        base = generate_random_text(rng, size)[:size]
        lines += [
            apply_random_edits(
                rng, base, rng.randint(0, size * config.edit_percent // 70 + 1)
            )
            for _ in range(25)
        ]
    documents_df = create_texts_df(spark, enumerate(lines))
    limit_expr = f"greatest(2, least(length(one.text), length(other.text)) * {config.edit_percent} div 100)"
    pairs_df = documents_df.alias("one").crossJoin(documents_df.alias("other"))
    pairs_df = pairs_df.filter(
        f"levenshtein(one.text, other.text) <= {limit_expr}"
    ).select("one.doc_id", "other.doc_id")
    matches = set(map(tuple, pairs_df.collect()))
    representatives = set(
        brute_force_components(
            range(len(lines)), lambda *pair: pair in matches
        ).values()
    )
    deduped_df = deduplicate_lines(documents_df, block_items=block_items)
    assert {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            deduped_df.filter("lines_kept > 0"), "document.doc_id"
        )
    } == representatives


def test_long_templated_lines_avoid_all_pairs_comparison(spark, tile_rows):
    # The notices and their edited copies are synthetic test data.
    rng = random.Random(8)
    prefix = (
        "These parcels left the depot and will reach you within three working days:"
    )
    lines = [f"{prefix} {rng.getrandbits(320):080x}" for _ in range(3000)]
    lines += [apply_random_edits(rng, line, 4) for line in lines[:200]]
    deduped_df = deduplicate_lines(
        create_texts_df(spark, enumerate(lines)), block_items=50
    )
    assert collect_sorted_rows(
        deduped_df.filter("lines_removed > 0"), "document.doc_id"
    ) == list(zip(range(3000, 3200)))
    assert sum(tile_rows) < 8 * len(lines)


@pytest.mark.parametrize("edits", [3, 25, 50, 110, 260])
def test_vectorized_comparison_is_exact_at_edit_limit_for_any_lane_width(
    monkeypatch, edits
):
    # The lines and their edited copies are synthetic test data.
    monkeypatch.setattr("haulbook.llm.edit_distance.TABLE_BYTES", 2**16)
    rng = random.Random(edits)
    base = "".join(rng.choices("abcd", k=6 * edits))
    lines = [base, base[edits:], base[edits // 2 :] + "z" * (edits // 2)]
    lines += [apply_random_edits(rng, base, edits) for _ in range(15)]
    code_points, offsets = to_code_points(pa.array(lines))
    original, *variants = np.split(code_points, offsets[1:-1])
    distances = [
        bisect_left(
            range(edits + 1), True, key=partial(within_edits, original, variant)
        )
        for variant in variants
    ]
    pairs = np.array([(0, i) for i in range(1, len(lines))]).T
    assert pairs_within_edits(code_points, offsets, pairs, np.array(distances)).all()
    assert not pairs_within_edits(
        code_points, offsets, pairs, np.array(distances) - 1
    ).any()


def test_small_tiles_are_compared_in_bulk(monkeypatch):
    # The lines and their edited copies are synthetic test data.
    monkeypatch.setattr(
        "haulbook.llm.edit_distance.within_edits",
        lambda *_: pytest.fail("compared one by one"),
    )
    rng, rows = random.Random(10), []
    for tile in range(300):
        line = generate_random_text(rng, 100)[:300]
        rows += [
            (tile, 0, 2 * tile, line),
            (tile, 0, 2 * tile + 1, "#" * (9 + tile % 2) + line[9:]),
        ]
    edges = neighbourhoods._link_tiles(
        neighbourhoods.BulkComparator(partial(compare_edits, limit=2, percent=3)), rows
    )
    assert sorted(edges) == [(item, item + 1) for item in range(0, 600, 4)]


def test_large_near_duplicate_cluster_is_regrouped_under_few_pivots(spark, monkeypatch):
    # The paragraph and its edited copies are synthetic test data.
    rng = random.Random(11)
    row_counts = []
    original_merge = line_dedup._merge_overlaps
    monkeypatch.setattr(
        line_dedup,
        "_merge_overlaps",
        lambda df: row_counts.append(df.count()) or original_merge(df),
    )
    base = generate_random_text(rng, 200)[:600]
    lines = [base, *(apply_random_edits(rng, base, 8) for _ in range(600))]
    deduped_df = deduplicate_lines(
        create_texts_df(spark, enumerate(lines)), block_items=100
    )
    assert collect_sorted_rows(
        deduped_df.filter("lines_kept > 0"), "document.doc_id"
    ) == [(0,)]
    assert max(row_counts) < 30 * len(lines)


def test_few_long_pairs_are_compared_in_bulk(monkeypatch):
    # The line and its edited copies are synthetic test data.
    monkeypatch.setattr(
        "haulbook.llm.edit_distance.within_edits",
        lambda *_: pytest.fail("compared one by one"),
    )
    line = generate_random_text(random.Random(12), 2000)[:5000]
    comparison = compare_edits(
        pa.array(
            [
                line,
                *("#" * num_edits + line[num_edits:] for num_edits in range(149, 153)),
            ]
        ),
        2,
        3,
    )
    assert list(comparison.narrow(0, np.arange(1, 5))) == [1, 2]


@pytest.mark.parametrize("most", [0, 6, 7, 14, 30])
def test_vectorized_comparison_with_per_pair_limits_matches_reference(most):
    # The lines and their edited copies are synthetic test data.
    rng, lines = random.Random(most), []
    for _ in range(200):
        line = "".join(rng.choices("a\0", k=rng.choice([0, 3, 20, 63, 64, 65, 130])))
        lines += [
            line,
            apply_random_edits(rng, line, rng.randint(0, most + 1), "a\0🚚"),
        ]
    pairs = np.arange(len(lines)).reshape(-1, 2)
    limits = np.array(rng.choices(range(most + 1), k=200))
    expected = [
        edit_distance(lines[i], lines[j]) <= limit
        for (i, j), limit in zip(pairs, limits)
    ]
    assert (
        list(pairs_within_edits(*to_code_points(pa.array(lines)), pairs.T, limits))
        == expected
    )


def test_band_keys_are_independent_of_batching(monkeypatch):
    rng, config = random.Random(13), LineMatchConfig()
    lines = pa.array(
        [
            generate_random_text(rng, 200, "abé語🚚")[: rng.randint(270, 330)]
            for _ in range(20)
        ]
    )
    band = int(math.log(300, BAND_RATIO))
    per_line_keys = [
        config.band_keys(lines.slice(i, 1), band) for i in range(len(lines))
    ]
    monkeypatch.setattr("haulbook.llm.segments.WINDOWS_AT_ONCE", 37)
    assert config.band_keys(lines, band) == [
        pa.concat_arrays(keys) for keys in zip(*per_line_keys)
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_dissimilar_lines_are_filtered_regardless_of_batch_boundaries(batch_rows):
    # The lines and their edited copies are synthetic test data.
    rng = random.Random(14)
    line_a, line_b, line_c = (
        generate_random_text(rng, 200, ascii_lowercase)[:size]
        for size in (500, 470, 470)
    )
    lines = pa.array([line_a, line_b, line_c, line_a + "#" * 15, line_b[1:]])
    pivots = [0, 0, 0, 1, 1, 1, 1, 2, 2]
    items = [3, 1, 0, 2, 1, 4, 2, 2, 3]
    data = {
        "pivot": pivots,
        "item": items,
        "length": [len(lines[item].as_py()) for item in items],
    }
    batches = pa.table(data | {"words": parity_words(lines.take(items))}).to_batches(
        batch_rows
    )
    candidate_pairs = [
        row
        for columns in line_dedup._filter_by_length_and_parity(
            LineMatchConfig(), batches
        )
        for row in zip(*columns)
    ]
    assert sorted(candidate_pairs) == [(0, 0), (0, 3), (1, 1), (1, 4)]


def test_removes_only_duplicate_lines_from_long_document(spark):
    lines = [f"row {i}" for i in range(200)]
    duplicate_lines = lines[::5]
    unique_lines = [line for i, line in enumerate(lines) if i % 5]
    deduped_df = deduplicate_lines(
        create_texts_df(spark, enumerate(map("\n".join, (duplicate_lines, lines))))
    )
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == [
        (0, "\n".join(duplicate_lines), 40, 0),
        (1, "\n".join(unique_lines), 160, 40),
    ]


def test_empty_input(spark):
    assert deduplicate_lines(create_texts_df(spark, [])).count() == 0


def test_rejects_config_that_allows_empty_segments():
    with pytest.raises(ValueError):
        LineMatchConfig(max_edits=3, min_length=3)
