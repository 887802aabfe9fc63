import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from fieldlake.plans.visits import quality, queries
from fieldlake.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.rows import read_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_duplicate_participant_groups_match_brute_force_comparison(spark, data_dir):
    participants_by_block = defaultdict(list)
    for row in read_rows(data_dir, "metadata_safety"):
        if None not in (row["extid"], row["full_name"], row["sex"], row["dob"]):
            name = row["full_name"].strip(" ").lower()
            participants_by_block[row["sex"], row["dob"]].append((row["extid"], name))
    groups = {}
    for participants in participants_by_block.values():
        for (extid, name), (other_extid, other_name) in combinations(participants, 2):
            if extid != other_extid and edit_distance(name, other_name) <= 1:
                merged_group = groups.get(extid, {extid}) | groups.get(
                    other_extid, {other_extid}
                )
                groups.update(dict.fromkeys(merged_group, merged_group))
    assert_rows_equal(
        queries.duplicate_participant_groups(spark, data_dir),
        [(extid, min(group), len(group)) for extid, group in groups.items()],
    )


def test_audit_sample_has_exact_size_per_worker_regardless_of_row_order(
    spark, data_dir
):
    sample = queries.visit_audit_sample(spark, data_dir).collect()
    visit_counts = Counter(row["wid"] for row in read_rows(data_dir, "form_safety"))
    expected_sizes = {wid: math.ceil(count / 20) for wid, count in visit_counts.items()}
    assert Counter(row.wid for row in sample) == expected_sizes
    assert len({row.instance_key for row in sample}) == len(sample)
    for row in sample:
        assert row.worker_visits == visit_counts[row.wid]
        assert row.sample_weight == visit_counts[row.wid] / expected_sizes[row.wid]
    shuffled_df = (
        read_table(spark, data_dir, "form_safety").repartition(5).orderBy(rand(1))
    )
    assert_rows_equal(quality.sample_visits_for_audit(shuffled_df), sample)


def test_audit_sample_approximates_visit_date_distribution(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sample = queries.visit_audit_sample(spark, data_dir).collect()
    visit_dates = [
        row["todays_date"] or date.max for row in read_rows(data_dir, "form_safety")
    ]
    for cutoff in set(visit_dates):
        cumulative_weight = sum(
            row.sample_weight
            for row in sample
            if (row.todays_date or date.max) <= cutoff
        )
        assert cumulative_weight == pytest.approx(
            sum(day <= cutoff for day in visit_dates), abs=0.08 * len(visit_dates)
        )
