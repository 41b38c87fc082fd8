"""Record linkage tests against a Python union-find. All emails and card numbers are synthetic."""

import random
from collections import Counter, defaultdict

from stowhouse.operators.linking import link_records
from stowhouse.session import create_local_df
from tests.support import to_multiset

INPUT_SCHEMA = "id bigint, email string, cc string"


def reference_record_linkage(rows, max_holders):
    ids_by_value, components = defaultdict(set), {}
    for record_id, *values in rows:
        if record_id is not None:
            components[record_id] = {record_id}
            for column_index, value in enumerate(values):
                ids_by_value[column_index, value].add(record_id)
    for (_, value), ids in ids_by_value.items():
        if value and len(ids) <= max_holders:
            merged = set().union(*(components[record_id] for record_id in ids))
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (record_id, min(component), len(component))
        for record_id, component in components.items()
    )


def test_long_shuffled_chain_forms_one_component(spark):
    ids = random.Random(5).sample(range(-(10**6), 10**6), 700)
    rows = [
        (key, f"e{index // 2}", f"c{(index + 1) // 2}") for index, key in enumerate(ids)
    ]
    assert to_multiset(
        link_records(create_local_df(spark, rows, INPUT_SCHEMA))
    ) == Counter((key, min(ids), 700) for key in ids)


def test_random_records_with_placeholders_and_nulls(spark):
    rng = random.Random(6)

    def random_value():
        return rng.choice(
            [
                None,
                "",
                "placeholder",
                f"v{rng.randrange(400)}",
                f"V{rng.randrange(400)}",
            ]
        )

    rows = [
        (rng.choice([None, *range(400)]), random_value(), random_value())
        for _ in range(700)
    ]
    rows += rows[:100]
    assert to_multiset(
        link_records(create_local_df(spark, rows, INPUT_SCHEMA), max_holders=4)
    ) == reference_record_linkage(rows, 4)


def test_shared_value_links_at_most_100_distinct_ids(spark):
    rows = [(key, "shared", None) for key in range(100)] * 2 + [
        (key, None, "shared") for key in range(100, 201)
    ]
    group_sizes = Counter(
        row.group_size
        for row in link_records(create_local_df(spark, rows, INPUT_SCHEMA)).collect()
    )
    assert group_sizes == {100: 100, 1: 101}
