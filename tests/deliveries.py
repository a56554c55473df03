"""Factories for source rows and test datasets. All people, products and claims are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.sources import schemas

SCHEMAS = {
    "claims": schemas.CLAIMS,
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "product_drafts": schemas.PRODUCTS,
    "claim_updates": schemas.CLAIM_UPDATES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
}

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def claim(claim_id, on="2023-06-15", **changes):
    """Build a valid claim, then override its fields with ``changes``."""
    return {
        "claim_id": claim_id,
        "customer_id": 1,
        "claim_date": on and datetime.fromisoformat(on),
        "claim_type": "AUTO",
        "claim_amount": 100.0,
        "status": "APPROVED",
        "country": "PT",
    } | changes


def customer(customer_id, **changes):
    """Build a valid customer with a canonical name, then override its fields with ``changes``."""
    return {
        "customer_id": customer_id,
        "name": f"Customer_{customer_id}",
        "country": "PT",
        "registration_date": date(2020, 1, 1),
        "tier": "GOLD",
        "lifetime_value": 1000.0,
    } | changes


def product(code, start="2020-01-01", end=None, **changes):
    """Build a product's first and current version, then override its fields with ``changes``."""
    return {
        "product_code": code,
        "product_name": f"{code} cover",
        "avg_premium": 1000,
        "commission_rate": 5,
        "risk_category": "LOW",
        "effective_date": start,
        "end_date": end,
        "version": 1,
        "is_current": True,
    } | changes


def message(update_id, updated_at, record):
    """Build a feed message containing a claim or customer record."""
    return {
        "update_id": update_id,
        "updated_at": datetime.fromisoformat(updated_at),
    } | record


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def frame(spark, table_name, rows):
    """Create a DataFrame from rows using the schema of the named source table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_dataframe(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``id bigint, name string``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_source_tables(output_dir, files=1, **tables):
    """Write all six source tables as ``files`` Parquet files each. Omitted tables are empty."""
    for table_name in SCHEMAS:
        path = Path(output_dir) / f"{table_name}.parquet"
        path.mkdir(parents=True)
        for part in range(files):
            rows = tables.get(table_name, [])[part::files]
            pq.write_table(
                create_arrow_table(table_name, rows), path / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_edge_case_tables(seed, n_claims=12_000):
    """Generate source tables with nulls, duplicates, ties and boundary values wherever possible.

    The data is skewed: a third of the claims share one customer, type and amount, and a third of
    the claim updates target a single claim.
    """
    rng = random.Random(seed)
    choice = rng.choice
    countries = ["PT", "PT", "PT", "BE", "pt", "BE ", "", None]
    claim_types = ["AUTO", "HEALTH", "HOME", "LIFE", "TRAVEL", "auto", "", None]
    statuses = ["APPROVED", "REJECTED", "PENDING", "IN_REVIEW", "approved", "", None]
    name_variants = [
        "Ana Bell",
        "ana bell ",
        "Ana Bel",
        "Anna Bell",
        "Ána Bell",
        "Ana Blel",
        "n/a",
        "",
    ]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_timestamp(start, days):
        # 02:30 falls in the DST gap of the test session's time zone on the last Sunday of March.
        seconds = choice([0, 0, 9_000, 86_399.999999, rng.randrange(86_400)])
        return start + timedelta(days=rng.randrange(days), seconds=seconds)

    def random_claim(claim_id, start, days):
        amount = choice(
            [0.0, -20.5, 500.0, 0.1] + [round(rng.lognormvariate(6, 1.5), 2)] * 6
        )
        row = {
            "claim_id": maybe_null(claim_id),
            "customer_id": maybe_null(rng.randrange(-3, n_claims // 15)),
            "claim_date": maybe_null(random_timestamp(start, days)),
            "claim_type": choice(claim_types),
            "claim_amount": maybe_null(amount),
            "status": choice(statuses),
            "country": choice(countries),
        }
        hot_key = {"customer_id": 7, "claim_type": "AUTO", "claim_amount": 500.0}
        return row | hot_key if rng.random() < 1 / 3 else row

    def random_customer():
        customer_id = 7 if rng.random() < 0.1 else rng.randrange(-3, n_claims // 16)
        names = [f"Customer_{customer_id}"] * 4 + [
            f"CUSTOMER_{customer_id}",
            f"Customer_0{customer_id}",
        ]
        return {
            "customer_id": maybe_null(customer_id),
            "name": maybe_null(
                choice([*names, f"Customer_{customer_id + 1}", choice(name_variants)])
            ),
            "country": choice(countries),
            "registration_date": maybe_null(
                date(rng.randrange(2019, 2025), choice([1, 7]), 1)
            ),
            "tier": choice(["BRONZE", "SILVER", "GOLD", "UNKNOWN", "gold", "", None]),
            "lifetime_value": choice(
                [None, 0.0, -5.0, 900.0, round(rng.uniform(1, 9_000), 2)]
            ),
        }

    def random_product_version():
        parsable_dates = [
            "2021",
            "2022-3",
            "2022-12-31",
            "2023-1-1",
            " 2023-03-26T02:30",
            "2024-02-29 x",
        ]
        invalid_dates = [None, "", "open", "2023-02-30", "01/04/2023"]
        return {
            "product_code": choice(claim_types),
            "product_name": choice(
                ["Plain", ' "Flex", plus ', "Två\nrader\r\n", "a\\", "", None]
            ),
            "avg_premium": choice([None, 0, 700, 1265]),
            "commission_rate": choice([None, 6, 7]),
            "risk_category": choice(["LOW", "HIGH", "", None]),
            "effective_date": choice(parsable_dates * 3 + invalid_dates),
            "end_date": choice(parsable_dates * 2 + invalid_dates),
            "version": choice([None, 1, 2, 3]),
            "is_current": choice([None, True, False]),
        }

    def build_feed(records):
        update_ids = rng.sample(range(10 * len(records)), len(records))
        return [
            {
                "update_id": update_id,
                "updated_at": random_timestamp(datetime(2025, 1, 20), 100),
            }
            | record
            for update_id, record in zip(update_ids, records)
        ]

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    claim_ids = rng.choices(range(4 * n_claims), k=n_claims)
    base_claims = [
        random_claim(claim_id, datetime(2022, 1, 1), 1_000) for claim_id in claim_ids
    ]
    spike_claims = [
        random_claim(4 * n_claims + n, datetime(2023, 3, 26), 1)
        for n in range(n_claims // 60)
    ]
    dated_claims = [row for row in base_claims if row["claim_date"]]
    recent_ids = [
        row["claim_id"] for row in dated_claims if row["claim_date"].year == 2024
    ]
    updated_ids = recent_ids[: n_claims // 400] + list(
        range(5 * n_claims, 5 * n_claims + n_claims // 8)
    )
    claim_updates = [
        random_claim(
            choice([updated_ids[0], choice(updated_ids), choice(updated_ids)]),
            datetime(2024, 12, 1),
            170,
        )
        for _ in range(n_claims * 2 // 3)
    ]
    tables = {
        "claims": base_claims + spike_claims,
        "customers": [random_customer() for _ in range(n_claims // 8)],
        "products": [random_product_version() for _ in range(24)],
        "product_drafts": [random_product_version() for _ in range(40)],
        "claim_updates": build_feed(claim_updates),
        "customer_updates": build_feed(
            [random_customer() for _ in range(n_claims // 10)]
        ),
    }
    return {table_name: add_duplicates(rows) for table_name, rows in tables.items()}
