"""Tests for probabilistic record linkage against ground-truth customer IDs."""

import random
from datetime import date, timedelta

from lossbook.identity.linkage import link_records
from lossbook.identity.queries import customer_probabilistic_linkage
from lossbook.runtime import tasks
from lossbook.sources.schemas import CUSTOMERS
from tests.comparison import assert_matches_sql
from tests.deliveries import customer, frame
from tests.work import measured


def generate_synthetic_customers(rng, count):
    """Yield random customers. Many share a name token; 10% share placeholders in most fields."""

    def make_word(syllables):
        return "".join(
            rng.choice("bdklmnrstv") + rng.choice("aeiouå") for _ in range(syllables)
        )

    placeholders = {
        "name": "Not Known",
        "registration_date": date(1900, 1, 1),
        "lifetime_value": 0.0,
    }
    for index in range(count):
        fields = {
            "name": f"{make_word(2)} {make_word(3)}".title(),
            "country": rng.choice(["PT", "PT", "BE", "PL"]),
            "registration_date": date(2015, 1, 1) + timedelta(rng.randrange(3_000)),
            "lifetime_value": round(rng.lognormvariate(8, 1), 2),
        }
        yield customer(index, **fields | (placeholders if index % 10 == 9 else {}))


def test_links_corrupted_duplicates_without_false_matches(spark):
    customers = list(generate_synthetic_customers(random.Random(0), 3_000))
    # Synthetic corruptions used to create near-duplicate records.
    corruptions = [
        lambda record: {"name": record["name"][:-1] + "q"},
        lambda record: {
            "name": record["name"].upper().replace(" ", "-"),
            "country": "IE",
        },
        lambda record: {
            "registration_date": record["registration_date"] + timedelta(40)
        },
        lambda record: {"lifetime_value": None, "country": None},
    ]

    def make_corrupted_copy(index, customer_id):
        record = customers[index]
        # Linkage does not compare tier, so it can hold the ground-truth customer ID.
        labels = {"customer_id": customer_id, "tier": str(index)}
        return record | corruptions[index % 4](record) | labels

    named_indices = [index for index in range(3_000) if index % 10 != 9]
    known_duplicates = [
        make_corrupted_copy(index, index) for index in named_indices[:400]
    ]
    unmatched = [make_corrupted_copy(index, None) for index in named_indices[400:500]]
    unmatched += [
        make_corrupted_copy(index, 10_000 + index) for index in named_indices[500:600]
    ]
    linked = link_records(
        frame(spark, "customers", customers + known_duplicates + unmatched)
    ).collect()

    known_id_rows = [row for row in linked if row.customer_id in range(3_000)]
    assert all(row.resolved_customer_id == row.customer_id for row in known_id_rows)
    reassigned_rows = [
        row for row in linked if row.resolved_customer_id != row.customer_id
    ]
    assert all(row.resolved_customer_id == int(row.tier) for row in reassigned_rows)
    assert all(0.9 <= row.match_probability <= 1 for row in reassigned_rows)
    assert len(reassigned_rows) >= 0.95 * len(unmatched)


def test_parallelism_scales_beyond_session_shuffle_partitions(
    spark, as_if_large, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(tasks, "ROWS_PER_PARTITION", 1_000)
    customers_df = frame(
        spark, "customers", list(generate_synthetic_customers(random.Random(0), 1_000))
    )
    with measured(spark, tmp_path) as metrics:
        assert len(link_records(customers_df).collect()) == 1_000
    assert max(metrics.task_rows) < 3_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_each_distinct_record_and_customer_id_maps_to_one_entity(spark, awkward_dir):
    linked_df = customer_probabilistic_linkage(spark, awkward_dir)
    expected_sql = "FROM customers UNION SELECT * EXCLUDE (update_id, updated_at) FROM customer_updates"
    assert_matches_sql(linked_df.select(CUSTOMERS.names), awkward_dir, expected_sql)
    id_entity_pairs = {(row.customer_id, row.entity) for row in linked_df.collect()}
    non_null_ids = [
        customer_id for customer_id, _ in id_entity_pairs if customer_id is not None
    ]
    assert len(non_null_ids) == len(set(non_null_ids))
    assert all(entity for _, entity in id_entity_pairs)
