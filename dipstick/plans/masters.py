"""Master data for sites, storages and their configured warning levels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY
from dipstick.functions.gauges import is_displayed_storage
from dipstick.functions.text import tank_label, format_display_name
from dipstick.operators.joins import join_dimension, lookup
from dipstick.operators.ranking import with_natural_rank
from dipstick.sources.tables import Tables

TILES_PER_ROW = 4


def get_stores(tables: Tables, *site_columns: str) -> DataFrame:
    """Return each site with its ``store_name`` and any requested site master columns."""
    return tables["site_master"].select(
        "site_id", F.col("name").alias("store_name"), *site_columns
    )


def get_stores_without_storage(tables: Tables, storage: Column) -> DataFrame:
    """Return the ID and ``store_name`` of sites with no storage matching the ``storage`` predicate."""
    sites_with_storage = (
        tables["storage_master"].where(storage).select("site_id").distinct()
    )
    return get_stores(tables).join(sites_with_storage, "site_id", "left_anti")


def get_visible_storages(tables: Tables, *site_columns: str) -> DataFrame:
    """Return the displayable storages (all except totals) at known sites, with unnormalized names."""
    storages = (
        tables["storage_master"]
        .where(is_displayed_storage())
        .withColumnRenamed("name", "tank_name")
    )
    return join_dimension(storages, get_stores(tables, *site_columns), ["site_id"])


def with_normalized_names(storages: DataFrame) -> DataFrame:
    """Normalize ``tank_name`` and ``product_name`` for display."""
    return storages.withColumns(
        {name: format_display_name(name) for name in ("tank_name", "product_name")}
    )


def with_warning_level(storages: DataFrame, product_levels: DataFrame) -> DataFrame:
    """Normalize names and add the effective ``warning_level`` and its ``level_source``.

    Levels are configured per store and product. Where tanks 1 and 2 feed a manifold of the same product,
    the level applies only to the manifold, and the entry's ``manifold_rule`` overrides it with 0
    for those tanks. Storages without an entry default to 0.
    """
    joined = join_dimension(
        with_normalized_names(storages),
        product_levels,
        ["store_name", "product_name"],
        "left",
    )
    level_source = (
        F.when(F.col("warning_level").isNull(), "default")
        .when(F.col("manifold_rule") & F.col("tank_name").rlike("[12]"), "override")
        .otherwise("product")
    )
    level = F.when(level_source == "product", F.col("warning_level")).otherwise(0)
    return joined.withColumns(
        {"level_source": level_source, "warning_level": level}
    ).drop("manifold_rule")


def get_storage_warning_levels(tables: Tables) -> DataFrame:
    """Return the key columns and ``warning_level`` of every visible storage."""
    storage_levels = with_warning_level(
        get_visible_storages(tables), tables["product_levels"]
    )
    return storage_levels.select(*STORAGE_KEY, "warning_level")


def tidy_tank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each storage's tank and product names and build its display label."""
    storages = Tables(spark, data_dir)["storage_master"].withColumnRenamed(
        "name", "tank_name"
    )
    return with_normalized_names(storages).select(
        *STORAGE_KEY, "tank_name", "product_name", tank_label().alias("label")
    )


def store_tile_layout(
    spark: SparkSession, data_dir: str, *, per_row: int = TILES_PER_ROW
) -> DataFrame:
    """Rank stores by name in natural sort order and assign each a row and column in the tile grid."""
    site_counts = (
        get_stores(Tables(spark, data_dir))
        .groupBy("store_name")
        .agg(F.count("*").alias("sites"))
    )
    tile_index = F.col("store_rank") - 1
    return with_natural_rank(site_counts, "store_name", "store_rank").withColumns(
        {
            "tile_row": F.call_function("div", tile_index, F.lit(per_row)),
            "tile_column": (tile_index % per_row).cast("int"),
        }
    )


def warning_level_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no configured warning level, and configured levels that no storage uses.

    A product without a level is not flagged as low until its tank is empty. An unused level usually
    indicates a different spelling of the same product.
    """
    tables = Tables(spark, data_dir)
    levels = tables["product_levels"]
    join_keys = ["store_name", "product_name"]
    in_use = (
        with_normalized_names(get_visible_storages(tables))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("storages"))
    )
    unmatched = in_use.join(levels, join_keys, "full").where(
        "storages IS NULL OR warning_level IS NULL"
    )
    known_stores = levels.select(
        "store_name", F.lit(True).alias("known_store")
    ).distinct()
    finding = (
        F.when(F.col("storages").isNull(), "unused_level")
        .when(F.col("known_store"), "no_level")
        .otherwise("unknown_store")
    )
    return lookup(unmatched, known_stores, ["store_name"], "left").select(
        *join_keys,
        finding.alias("finding"),
        F.zeroifnull("storages").alias("storages"),
        "warning_level"
    )
