"""Reading and writing the stored tables.

Raw tables are Parquet, one table per ``<directory>/<name>.parquet``.  Reads
declare the expected schema so that a changed upstream type fails loudly,
and select only the requested columns so that Spark prunes the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables, as delivered by the source systems.
RAW_SCHEMAS: dict[str, str] = {
    "tube_products": (
        "product_id bigint, sku string, category string, additive string, cap_color string, "
        "volume_ml double, brand string, list_price decimal(12,2), pack_size int, launched_on date"
    ),
    "lab_buyers": (
        "buyer_id bigint, buyer_name string, buyer_type string, region string, city string, "
        "tax_id string, registered_on date"
    ),
    "tube_order_lines": (
        "order_id bigint, line_no int, ordered_at timestamp_ntz, buyer_id bigint, product_id bigint, "
        "qty int, unit_price decimal(12,2), discount double, amount decimal(16,2), status string, "
        "channel string, comment string, ingested_at timestamp_ntz"
    ),
    "policyholders": (
        "holder_id bigint, birth_date date, sex string, region string, segment string, "
        "monthly_income decimal(14,2), channel string, registered_at timestamp_ntz"
    ),
    "premium_payments": (
        "payment_id bigint, holder_id bigint, policy_no string, product_line string, "
        "paid_at timestamp_ntz, booked_at timestamp_ntz, amount decimal(14,2), kind string, "
        "method string, status string"
    ),
    "cardio_subjects": (
        "subject_id bigint, site string, age int, sex string, chest_pain string, resting_bp int, "
        "cholesterol int, fasting_bs boolean, resting_ecg string, max_hr int, exercise_angina boolean, "
        "oldpeak double, st_slope string, smoker boolean, heart_disease int, recorded_on date"
    ),
    "matches": (
        "match_id bigint, start_time timestamp_ntz, duration_s int, game_mode string, lobby_type string, "
        "cluster_region string, patch string, avg_rank_tier int, radiant_win boolean"
    ),
    "match_players": (
        "match_id bigint, player_slot int, account_id bigint, hero_id int, kills int, deaths int, "
        "assists int, gold_per_min int, xp_per_min int, last_hits int, hero_damage int, net_worth int, "
        "leaver_status int, items array<int>"
    ),
    "property_listings": (
        "listing_id bigint, scraped_at timestamp_ntz, source string, region string, district string, "
        "market string, rooms int, area_text string, price_text string, floor int, floors_total int, "
        "build_year int, description string"
    ),
    "talks": (
        "talk_id bigint, title string, speaker_id bigint, speaker string, event string, "
        "recorded_on date, published_at timestamp_ntz, duration_s int, views bigint, comments int, "
        "languages int, tags string, description string"
    ),
}


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession,
    directory: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``directory``, optionally only ``columns`` in that order.

    Known raw tables are read with their declared schema.  Asking for a column
    that the stored files lack, or one that they should have by the declared
    schema if no columns are named, raises ``ValueError`` before any data is read.
    """
    path = table_path(directory, name)
    df = stored = spark.read.parquet(path)
    if name in RAW_SCHEMAS:
        df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    missing = [c for c in columns or df.columns if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} has no column(s) {', '.join(missing)}")
    return df if columns is None else df.select(*columns)


def save_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet at ``path``, partitioned by ``partition_by``.

    The default mode refuses to write into an existing folder and leaves it untouched.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` and return the written table, read back with its column order.

    Reading the written files back cuts the lineage: later steps start from
    stored data instead of recomputing the plan that produced it.
    """
    save_table(df, path, partition_by, mode)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
